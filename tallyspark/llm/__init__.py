"""Preparing text corpora for training language models.

Each module is one operator: it takes DataFrames and returns DataFrames, and the function at
its end reads the tables of a folder and applies it with production settings.  Python parts run
inside Spark tasks on Arrow batches with numpy; Spark partitions and shuffles the work.
"""
