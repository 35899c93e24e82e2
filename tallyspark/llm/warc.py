"""Web archives (WARC 1.1) as a Spark data source, read and written.

``register(spark)`` makes the format ``warc`` known to a session.  Archives are compressed record
by record.  A reader plans one partition per group of files, takes over filters on
``record_type`` and ``target_uri``, parses a record's headers first, and skips the payload of
records that a filter rejects.  Option ``payload`` set to false leaves payloads out of the result;
option ``measure`` set to true takes lengths and digests from the stored payloads, not from the
headers.  The writer stores every payload once: pages whose payload another page keeps become revisit
records.

Any archive whose name holds ``.warc`` and ends in ``.gz`` is read.  The payload of a record without
an HTTP header, such as extracted text or metadata, is its whole block.  Uncompressed archives are an
error.
"""

from __future__ import annotations

import base64
import hashlib
import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
import pyarrow.fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.datasource import DataSource, DataSourceArrowWriter, DataSourceReader, EqualTo, Filter, In, InputPartition, WriterCommitMessage

from tallyspark.sources.files import arrow_uri

from .storage import Workspace

SCHEMA = "record_id string, record_type string, target_uri string, refers_to string, payload_digest string, payload_length long, payload binary"
PAGE_ID = "urn:page:"
IDENTICAL = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
PARTITION_BYTES, BATCH_BYTES, CHUNK = 64 << 20, 8 << 20, 256 << 10
DATE = "1970-01-01T00:00:00Z"


@dataclass
class Files(InputPartition):
    paths: list[str]


@dataclass
class Written(WriterCommitMessage):
    path: str | None


class WarcSource(DataSource):
    """Format ``warc``; option ``path`` names a folder of archives."""

    @classmethod
    def name(cls) -> str:
        return "warc"

    def schema(self) -> str:
        return SCHEMA

    def reader(self, schema) -> DataSourceReader:
        return WarcReader(self.options)

    def writer(self, schema, overwrite: bool) -> DataSourceArrowWriter:
        return WarcWriter(self.options["path"])


class WarcReader(DataSourceReader):
    def __init__(self, options):
        self.path = options["path"]
        self.with_payload = options.get("payload", "true").lower() == "true"
        self.measure = options.get("measure", "false").lower() == "true"
        self.wanted: dict[str, set] = {}

    def pushFilters(self, filters: list[Filter]) -> Iterator[Filter]:
        """Take over equality and IN filters on header columns; Spark applies the others."""
        for item in filters:
            column = item.attribute[0] if isinstance(item, (EqualTo, In)) and len(item.attribute) == 1 else None
            if column in ("record_type", "target_uri"):
                values = {item.value} if isinstance(item, EqualTo) else set(item.value)
                self.wanted[column] = self.wanted.get(column, values) & values
            else:
                yield item

    def partitions(self) -> list[InputPartition]:
        files, folder = pa.fs.FileSystem.from_uri(arrow_uri(self.path))
        found = [i for i in files.get_file_info(pa.fs.FileSelector(folder)) if i.is_file and ".warc" in i.base_name]
        plain = [i.base_name for i in found if not i.base_name.endswith(".gz")]
        if plain:
            raise ValueError(f"archives must be compressed record by record: {plain[:3]}")
        groups, size = [[]], 0
        for info in sorted(found, key=lambda i: i.base_name):
            if groups[-1] and size + info.size > PARTITION_BYTES:
                groups.append([])
                size = 0
            groups[-1].append(info.base_name)
            size += info.size
        return [Files(group) for group in groups]

    def read(self, partition: Files) -> Iterator[pa.RecordBatch]:
        files, folder = pa.fs.FileSystem.from_uri(arrow_uri(self.path))
        rows, size = [], 0
        for name in partition.paths:
            with files.open_input_stream(f"{folder}/{name}", compression=None) as stream:
                for row in self._records(stream):
                    rows.append(row)
                    size += 500 + len(row[-1] or b"")
                    if size > BATCH_BYTES:
                        yield _batch(rows)
                        rows, size = [], 0
        yield _batch(rows)

    def _records(self, stream) -> Iterator[tuple]:
        rest = b""
        while rest or (rest := stream.read(CHUNK)):
            member, head, row, body = zlib.decompressobj(31), b"", None, []
            while not member.eof:
                piece = member.decompress(rest)
                rest = member.unused_data if member.eof else stream.read(CHUNK)
                if row is None:
                    head += piece
                    cut = head.find(b"\r\n\r\n")
                    if cut < 0:
                        continue
                    headers = _headers(head[:cut])
                    row, piece = self._wanted(headers), head[cut + 4:]
                if row:
                    body.append(piece)
                if not rest and not member.eof:
                    raise EOFError("the archive ends within a record")
            if row:
                yield self._row(headers, b"".join(body)[:int(headers["content-length"])])

    def _wanted(self, headers: dict[str, str]) -> bool:
        own = {"record_type": headers.get("warc-type"), "target_uri": headers.get("warc-target-uri")}
        return all(own[column] in values for column, values in self.wanted.items())

    def _row(self, headers: dict[str, str], block: bytes) -> tuple:
        payload, length, digest = block, len(block), headers.get("warc-payload-digest", "").removeprefix("sha1:") or None
        if headers.get("content-type", "").startswith("application/http"):
            http, _, payload = block.partition(b"\r\n\r\n")
            declared = _headers(http).get("content-length")
            length = int(declared) if declared else None
        if headers.get("warc-type") == "revisit":
            payload = None
        elif self.measure:
            length, digest = len(payload), sha1_base32(payload)
        return (headers.get("warc-record-id", "").strip("<>"), headers.get("warc-type"), headers.get("warc-target-uri"), headers.get("warc-refers-to", "").strip("<>") or None,
                digest, length, payload if self.with_payload else None)


def sha1_base32(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def _headers(raw: bytes) -> dict[str, str]:
    lines = (line.partition(":") for line in raw.decode("utf-8", "replace").split("\r\n")[1:])
    return {name.strip().lower(): value.strip() for name, _, value in lines}


def _batch(rows: list[tuple]) -> pa.RecordBatch:
    columns = list(zip(*rows)) if rows else [()] * 7
    kinds = [pa.string()] * 5 + [pa.int64(), pa.binary()]
    return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)], names=[part.split()[0] for part in SCHEMA.split(", ")])


class WarcWriter(DataSourceArrowWriter):
    """Writes ``page_id``, ``url``, ``payload`` and ``refers_to`` as one archive per task.

    Each attempt writes a file of its own under ``_temporary``; the commit moves the files of the
    attempts that counted, so a lost executor leaves no partial or double records.
    """

    def __init__(self, path: str):
        self.path = path

    def write(self, iterator: Iterator[pa.RecordBatch]) -> WriterCommitMessage:
        files, folder = pa.fs.FileSystem.from_uri(arrow_uri(self.path))
        task = TaskContext.get()
        name = f"part-{task.partitionId():06d}-{task.taskAttemptId()}.warc.gz"
        files.create_dir(f"{folder}/_temporary", recursive=True)
        n = 0
        with files.open_output_stream(f"{folder}/_temporary/{name}", compression=None) as out:
            for batch in iterator:
                for page_id, url, payload, refers_to in zip(*(batch.column(c).to_pylist() for c in ("page_id", "url", "payload", "refers_to"))):
                    out.write(archived(page_id, url, payload or b"", refers_to))
                    n += 1
        return Written(name if n else None)

    def commit(self, messages: list[WriterCommitMessage | None]) -> None:
        files, folder = pa.fs.FileSystem.from_uri(arrow_uri(self.path))
        files.create_dir(folder, recursive=True)
        for message in messages:
            if message and message.path:
                files.move(f"{folder}/_temporary/{message.path}", f"{folder}/{message.path}")

    def abort(self, messages: list[WriterCommitMessage | None]) -> None:
        """Files of a failed write stay under ``_temporary``, where no reader looks."""


def archived(page_id: int | None, url: str | None, payload: bytes, refers_to: int | None) -> bytes:
    """One compressed record: a response, or a revisit if another page keeps the same payload."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    revisit = refers_to is not None
    block = http if revisit else http + payload
    head = [f"WARC-Type: {'revisit' if revisit else 'response'}", f"WARC-Record-ID: <{PAGE_ID}{'' if page_id is None else page_id}>", f"WARC-Date: {DATE}",
            f"WARC-Payload-Digest: sha1:{sha1_base32(payload)}", "Content-Type: application/http; msgtype=response", f"Content-Length: {len(block)}"]
    if url is not None:
        head.append(f"WARC-Target-URI: {' '.join(url.split())}")
    if revisit:
        head += [f"WARC-Refers-To: <{PAGE_ID}{refers_to}>", f"WARC-Profile: {IDENTICAL}"]
    packer = zlib.compressobj(3, zlib.DEFLATED, 31)
    return packer.compress("\r\n".join(["WARC/1.1", *head, "", ""]).encode() + block + b"\r\n\r\n") + packer.flush()


def register(spark: SparkSession) -> None:
    """Make format ``warc`` known; Spark offers filters to Python sources only with this setting."""
    spark.dataSource.register(WarcSource)
    spark.conf.set("spark.sql.python.filterPushdown.enabled", "true")


def write_archives(pages: DataFrame, path: str, least_bytes: int = 0) -> None:
    """Archive every row of ``pages`` (``page_id``, ``url``, ``html``); a null page is empty.

    Of pages with equal payloads of at least ``least_bytes``, the one with the largest page_id is a
    response and the others refer to it; rows that repeat that id are responses too, and so are
    pages without an id.
    """
    spark = pages.sparkSession
    register(spark)
    own = pages.select("page_id", "url", F.coalesce("html", F.lit("")).cast("binary").alias("payload")).withColumn("digest", F.sha1("payload"))
    kept = (own.where(F.col("page_id").isNotNull() & (F.length("payload") >= least_bytes)).groupBy("digest")
            .agg(F.max("page_id").alias("keeper"), F.count("*").alias("n")).where("n > 1").drop("n"))
    kept = Workspace(spark, "warc").save(kept, "shared-payloads")
    refers_to = F.when(F.col("page_id") != F.col("keeper"), F.col("keeper"))
    rows = own.join(kept, "digest", "left").select("page_id", "url", "payload", refers_to.alias("refers_to"))
    rows.write.format("warc").mode("append").save(path)


def read_archives(spark: SparkSession, path: str, payload: bool = True, measure: bool = False) -> DataFrame:
    """All records of the archives in a folder, as columns of SCHEMA; revisits have no payload.

    With ``measure`` the length and digest of every stored payload are computed from what was read;
    revisits, which store none, keep those of their headers.
    """
    register(spark)
    return spark.read.format("warc").options(payload=str(payload).lower(), measure=str(measure).lower()).load(path)


def archived_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Archive the whole pages table in the shared folder, then list what the archives hold."""
    path = f"{Workspace(spark, 'archives').root}/pages"
    write_archives(spark.read.parquet(f"{tables_dir}/pages.parquet"), path)

    def page(column: str) -> F.Column:
        return F.expr(f"try_cast(replace({column}, '{PAGE_ID}', '') as bigint)")

    return read_archives(spark, path, payload=False, measure=True).select(
        page("record_id").alias("page_id"), F.col("payload_length").alias("payload_bytes"), "payload_digest", "record_type", page("refers_to").alias("refers_to"))
