"""File-level sources: listings, CSV scans with declared schemas, and byte copies between folders.

Listings use Spark's ``binaryFile`` source with only the ``path`` column selected, so file
contents are not read; listing and reading are distributed like any other scan.
"""

from __future__ import annotations

import re
from typing import Iterator
from urllib.parse import unquote, urlparse

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

CORRUPT = "_corrupt_record"
# Read options for standard CSV: a quote inside a quoted field is doubled, an unquoted empty
# field is null and a quoted empty field ("") is the empty string.  Spark's defaults escape
# with a backslash and use the empty string itself as the null marker, which would turn
# both empty forms into null.  A header that differs from the schema is an error: columns are
# matched by position, so values would otherwise land in the wrong ones.
NULL_MARKER = "\u0000"
CSV_READ_OPTIONS = {"nullValue": NULL_MARKER, "escape": '"', "ignoreLeadingWhiteSpace": "false",
                    "ignoreTrailingWhiteSpace": "false", "enforceSchema": "false"}

# File streams forget files much older than the newest one they have seen, unless told otherwise.
KEEP_OLD_FILES = {"maxFileAge": "36500d"}


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a folder or file exists.  Asks the file system itself, without listing what a folder holds."""
    place = spark._jvm.org.apache.hadoop.fs.Path(path)
    return place.getFileSystem(spark._jsc.hadoopConfiguration()).exists(place)


def list_data_files(spark: SparkSession, root: str, suffix: str = ".csv") -> DataFrame:
    """Every file under ``root`` (recursively) whose name ends in ``suffix``: path, size, mtime.

    A missing root gives an empty listing.
    """
    schema = "path string, length bigint, modificationTime timestamp"
    if not path_exists(spark, root):
        return spark.createDataFrame([], schema)
    return (spark.read.format("binaryFile").option("recursiveFileLookup", "true")
            .option("pathGlobFilter", f"*{suffix}").load(root)
            .select("path", "length", "modificationTime"))


def list_partitions(spark: SparkSession, root: str, column: str) -> DataFrame:
    """Folders ``<column>=<value>`` right under ``root``: their value and ``path``.

    A task lists them and their files are not looked at, so what the driver gets does not grow with
    the number of folders.
    """
    def folders(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        import pyarrow.fs as pafs
        for _ in batches:
            fs, base = _filesystem(root)
            names = [entry.base_name for entry in fs.get_file_info(pafs.FileSelector(base))
                     if entry.type == pafs.FileType.Directory and entry.base_name.startswith(f"{column}=")]
            yield pd.DataFrame({column: [unquote(name[len(column) + 1:]) for name in names],
                                "path": [f"{root.rstrip('/')}/{name}" for name in names]}, dtype="str")

    return spark.range(0, 1, 1, 1).mapInPandas(folders, f"{column} string, path string")


def existing_folders(spark: SparkSession, root: str, names: list[str]) -> set[str]:
    """Which of these names ``root`` holds.  Each task asks for a share of them, so other folders cost nothing."""
    def found(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        import pyarrow.fs as pafs
        fs, base = _filesystem(root.rstrip("/"))
        for pdf in batches:
            infos = fs.get_file_info([f"{base}/{name}" for name in pdf["name"]])
            yield pdf[[info.type != pafs.FileType.NotFound for info in infos]]

    if not path_exists(spark, root):
        return set()
    return {r.name for r in spark.createDataFrame([(n,) for n in names], "name string").mapInPandas(found, "name string").collect()}


def path_batches(files: DataFrame, most: int) -> Iterator[list[str]]:
    """The ``path`` column in lists of about ``most`` paths, for readers that take a list of files.

    Only one list is held at a time, so a backlog of any length passes through the driver in pieces.
    """
    files = files.select("path").persist()
    try:
        lists = -(-files.count() // most)
        for i in range(lists):
            paths = [r.path for r in files.where(F.pmod(F.xxhash64("path"), F.lit(lists)) == i).collect()]
            if paths:
                yield paths
    finally:
        files.unpersist()


def csv_scan(spark: SparkSession, path, schema: T.StructType | str | None = None, header: bool = True,
             keep_corrupt: bool = False, multi_line: bool = False, **options) -> DataFrame:
    """Read CSV with a declared schema (or inference when none is given).

    With ``keep_corrupt`` malformed records are kept and their raw text is placed in
    ``_corrupt_record`` instead of being dropped.
    """
    reader = (spark.read.option("header", str(header).lower()).option("multiLine", str(multi_line).lower())
              .options(**CSV_READ_OPTIONS))
    if schema is None:
        reader = reader.option("inferSchema", "true")
    else:
        st = schema if isinstance(schema, T.StructType) else T._parse_datatype_string(schema)
        if keep_corrupt:
            st = T.StructType(list(st.fields) + [T.StructField(CORRUPT, T.StringType())])
            reader = reader.option("mode", "PERMISSIVE").option("columnNameOfCorruptRecord", CORRUPT)
        reader = reader.schema(st)
    for k, v in options.items():
        reader = reader.option(k, v)
    return reader.csv(path)


def parquet_scan(spark: SparkSession, path: str) -> DataFrame:
    """Read a Parquet file or folder."""
    return spark.read.parquet(path)


def arrow_uri(uri: str) -> str:
    """A path as pyarrow expects it: Hadoop's names for the S3 scheme become ``s3``."""
    return re.sub(r"^s3[an]://", "s3://", uri)


def _filesystem(uri: str):
    import pyarrow.fs as pafs
    uri = arrow_uri(uri)
    parsed = urlparse(uri)
    if parsed.scheme in ("", "file"):
        return pafs.LocalFileSystem(), parsed.path
    fs, path = pafs.FileSystem.from_uri(uri)
    return fs, path


def copy_contents(batch: DataFrame, target_root: str) -> DataFrame:
    """Write each row's ``content`` to ``<target_root>/<dataset>/<file_name>``, byte for byte.

    Runs inside the executors: each task writes the files of its own partition, so file
    bytes never pass through the driver.  Rewriting a file with the same bytes is
    harmless, which makes a replayed batch safe.
    """
    def write(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            out = []
            for dataset, name, content in zip(pdf["dataset"], pdf["file_name"], pdf["content"]):
                fs, base = _filesystem(f"{target_root.rstrip('/')}/{dataset}")
                fs.create_dir(base, recursive=True)
                with fs.open_output_stream(f"{base}/{name}") as fh:
                    fh.write(content)
                out.append((dataset, name, len(content)))
            yield pd.DataFrame(out, columns=["dataset", "file_name", "bytes"])

    return batch.select("dataset", "file_name", "content").mapInPandas(
        write, "dataset string, file_name string, bytes bigint")


def dataset_root_name(root: str, path_col: str = "path") -> F.Column:
    """The folder right under ``root`` that holds a file, however deep (its dataset)."""
    below = F.substring_index(path_col, f"{urlparse(root).path.rstrip('/')}/", -1)
    return F.element_at(F.split(below, "/"), 1)


def literal_path(path: str) -> str:
    """A path whose name may hold pattern characters, written so that readers take it literally."""
    return re.sub(r"([\\\[\]{}*?])", r"\\\1", path)
