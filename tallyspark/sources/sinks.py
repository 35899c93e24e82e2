"""Writers used by the jobs.

Writes are whole-folder replacements or per-partition replacements, so a job that is
stopped and rerun leaves one copy of its output, never a doubled one.  Appends are kept
only where accumulating is the point (exports, manifests).
"""

from __future__ import annotations

import csv
import io
import re
import uuid
from typing import Iterator, Sequence

import pandas as pd
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from tallyspark.sources.files import _filesystem


# Write options for standard CSV (see write_csv).
CSV_WRITE_OPTIONS = {"escape": '"', "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false"}


def write_parquet(df: DataFrame, path: str, mode: str = "overwrite", partition_by: Sequence[str] = ()) -> str:
    """Write ``df`` as Parquet (replacing the folder by default), optionally partitioned."""
    writer = df.write.mode(mode)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return path


def replace_partitions(df: DataFrame, path: str, partition_by: Sequence[str], fmt: str = "parquet",
                       **options) -> str:
    """Overwrite only the partitions present in ``df``; the others stay as they are.

    Spark stages the new files and swaps whole partition folders in at job commit, so a
    run that dies midway leaves the previous version of every partition in place.
    """
    writer = (df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
              .partitionBy(*partition_by).format(fmt))
    for k, v in options.items():
        writer = writer.option(k, v)
    writer.save(path)
    return path


def partition_folder(column: str, value: str) -> str:
    """The folder name that Spark gives a partition."""
    escaped = re.sub(r"""[\x01-\x1f"#%'*/:=?\\\x7f{\[\]^]""", lambda found: f"%{ord(found[0]):02X}", value)
    return f"{column}={escaped}"


def write_csv_per_file(rows: DataFrame, path: str, partition_by: str) -> None:
    """Write the rows of a file scan as one CSV file for each file read, in the folder of its partition.

    For many small files: Spark's own writer stages, renames and sets rights file by file, which takes far
    longer than writing them.  A file that was read in several pieces gives one for each piece.  Each appears
    under its name once it is complete, and a task that runs again writes the same names.  Nothing that
    an earlier run left in a folder is removed; ``replace_partitions`` does that.
    """
    columns = [c for c in rows.columns if c != partition_by]
    header = io.StringIO()
    csv.writer(header, lineterminator="\n").writerow(columns)
    name = F.format_string("part-%016x-%d.csv", F.xxhash64("_metadata.file_path"), F.col("_metadata.file_block_start"))
    lines = rows.select(F.col(partition_by).alias("value"), name.alias("name"), F.to_csv(F.struct(*columns), CSV_WRITE_OPTIONS).alias("line"))

    def write(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        fs, base = _filesystem(path.rstrip("/"))
        current = out = None

        def finish() -> None:
            if out is not None:
                out.close()
                fs.move(hidden, target)

        for batch in batches:
            for key, part in batch.groupby(["value", "name"], sort=False)["line"]:
                if key != current:
                    finish()
                    current, folder = key, f"{base}/{partition_folder(partition_by, key[0])}"
                    fs.create_dir(folder, recursive=True)
                    target, hidden = f"{folder}/{key[1]}", f"{folder}/.{uuid.uuid4().hex}"
                    out = fs.open_output_stream(hidden)
                    out.write(header.getvalue().encode())
                out.write(("\n".join(part) + "\n").encode())
        finish()
        yield pd.DataFrame({"done": [True]})

    lines.mapInPandas(write, "done boolean").write.format("noop").mode("overwrite").save()


def merge_into_partitions(updates: DataFrame, table_path: str, keys: Sequence[str],
                          partition_by: Sequence[str]) -> None:
    """Replace the rows whose ``keys`` appear in ``updates``, rewriting only touched partitions.

    Rows of a touched partition with other keys are kept.  The merged partitions are
    checkpointed to the shared checkpoint folder before they are swapped in, so the write
    never reads the files it replaces, and running the same update twice leaves the same
    table.
    """
    spark = updates.sparkSession
    updates = updates.persist()
    try:
        current = spark.read.schema(updates.schema).parquet(table_path)
        touched = updates.select(*partition_by).distinct()
        kept = (current.join(touched, list(partition_by), "left_semi")
                .join(updates.select(*keys).distinct(), list(keys), "left_anti"))
        merged = kept.unionByName(updates)
    except AnalysisException:
        merged = updates
    # Rebalancing writes few files for each small partition and splits a very large one.
    replace_partitions(merged.hint("rebalance", *partition_by).checkpoint(eager=True), table_path, partition_by)
    updates.unpersist()


def write_csv(df: DataFrame, path: str, header: bool = True, mode: str = "overwrite", **options) -> str:
    """Standard CSV: fields with commas, quotes or line breaks are quoted; null is an empty field.

    Spark's writer trims surrounding white space and escapes quotes with a backslash by
    default; here quotes are doubled and text values round-trip unchanged.
    """
    writer = (df.write.mode(mode).option("header", str(header).lower()).options(**CSV_WRITE_OPTIONS))
    for k, v in options.items():
        writer = writer.option(k, v)
    writer.csv(path)
    return path


def csv_append(df: DataFrame, path: str, header: bool = True) -> str:
    """Append headered CSV parts; every call adds a new set of files."""
    return write_csv(df, path, header=header, mode="append")


def parquet_append(df: DataFrame, path: str) -> str:
    """Append Parquet files; every call adds a new set of files."""
    return write_parquet(df, path, mode="append")


def export_counted(df: DataFrame, path: str, fmt: str = "csv", mode: str = "append", **options) -> int:
    """Write ``df`` and return the number of rows written, counted during the write itself.

    The count is an observed metric of the writing job, so the table is scanned once.
    """
    obs = Observation("rows_written")
    observed = df.observe(obs, F.count(F.lit(1)).alias("rows"))
    writer = observed.write.mode(mode).format(fmt)
    for k, v in options.items():
        writer = writer.option(k, v)
    writer.save(path)
    return int(obs.get["rows"])
