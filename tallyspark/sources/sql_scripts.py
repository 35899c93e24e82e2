"""Running SQL held in script files against registered DataFrames.

Scripts are plain Spark SQL; named parameters (``:dept``) are bound by Spark itself, so
values never get spliced into the text.
"""

from __future__ import annotations

from typing import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession


def load_script(path: str) -> str:
    """The text of a SQL script file, without a trailing semicolon."""
    with open(path, encoding="utf-8") as fh:
        return fh.read().strip().rstrip(";")


def run_sql_scripts(spark: SparkSession, views: Mapping[str, DataFrame], scripts: Sequence[str],
                    params: Mapping[str, object] | None = None) -> list[DataFrame]:
    """Register ``views`` and run each script (a file path or inline SQL) in order.

    Each script gets only the parameters it mentions.  Results stay lazy.
    """
    for name, df in views.items():
        df.createOrReplaceTempView(name)
    results = []
    for script in scripts:
        text = load_script(script) if script.endswith(".sql") else script
        used = {k: v for k, v in (params or {}).items() if f":{k}" in text}
        results.append(spark.sql(text, args=used) if used else spark.sql(text))
    return results
