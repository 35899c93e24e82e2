"""tallyspark: reconciliation, cleaning and reporting jobs built on Spark DataFrames.

The library groups its code by role:

* ``sources``   - readers and writers (Parquet, CSV, keyed JSON, JDBC, SQL scripts, catalog).
* ``functions`` - column expressions (rates, run-length masks, UTC dates, file lineage).
* ``operators`` - reusable DataFrame transformations (cleaning, latest version per key,
  top rows per group, shares of a total, working-day calendars).
* ``plans``     - the jobs themselves, each a function of ``(spark, tables_dir)``
  returning a lazy DataFrame, plus DuckDB SQL that states the same result.
* ``streaming`` - Structured Streaming forms of the incremental jobs.
"""

__version__ = "0.1.0"
