"""The jobs.  Each module holds DataFrame-level building blocks, one function per job taking
``(spark, tables_dir)``, and DuckDB SQL constants that state the same results for tests."""
