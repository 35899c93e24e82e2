"""Column expressions built from Spark's own functions (no Python workers): rates, rounding,
run-length encodings and digests, UTC dates, label normalisation and file lineage."""
