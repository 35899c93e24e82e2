"""Readers and writers: raw tables with declared schemas, CSV, Parquet, keyed JSON and binary
file scans, JDBC, SQL script files and replay-safe sinks."""
