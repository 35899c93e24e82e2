"""Streaming jobs over chat-message events and the leave feed.

* :func:`strike_counts` tallies flagged messages per known employee.  Redelivered copies
  are dropped by message id; that de-duplication state only holds flagged messages of
  known employees, which are exactly the strikes being counted.
* :func:`flagged_windows_stream` counts flagged messages per event-time hour.  A message is
  accepted when it is received at most two hours after it was sent.  The ids counted are a
  stored table by day of sending, so the stream itself holds no state that grows or expires.
* :func:`leave_status_merge` applies leave versions arriving in any order to the leave
  table; a higher ``seq`` (then a greater status) replaces the stored row.

All sinks are written from ``foreachBatch`` as replacements of the keys or partitions a
batch touched, so a batch replayed after a failure leaves the same table.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyspark.functions.scalar import utc_date
from tallyspark.operators.versions import latest_per_key, upsert_latest
from tallyspark.session import few_partitions, quick_listing
from tallyspark.sources.files import KEEP_OLD_FILES, path_exists
from tallyspark.sources.sinks import merge_into_partitions, replace_partitions, write_parquet
from tallyspark.sources.tables import LEAVE_SCHEMA, MESSAGE_SCHEMA

MICROS_PER_HOUR = 3_600_000_000


def _message_stream(spark: SparkSession, source_dir: str, files_per_batch: int | None, fmt: str = "parquet") -> DataFrame:
    reader = spark.readStream.schema(MESSAGE_SCHEMA).options(**KEEP_OLD_FILES)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", str(files_per_batch))
    return reader.format(fmt).load(source_dir)


def strike_counts(messages: DataFrame, employees: DataFrame) -> DataFrame:
    """Streaming distinct flagged message ids per employee of the employee table."""
    known = employees.select("emp_id").where(F.col("emp_id").isNotNull()).distinct()
    flagged = messages.where(F.col("flagged") == F.lit(True)).join(known, "emp_id", "inner")
    return (flagged.dropDuplicates(["message_id"])
            .groupBy("emp_id").agg(F.count(F.lit(1)).alias("strike_count")))


def strike_stream(spark: SparkSession, source_dir: str, employees: DataFrame, result_path: str,
                  checkpoint: str, files_per_batch: int | None = None) -> None:
    """Run the strike tally over every available message file, then stop.

    Each batch rewrites the tally table from the complete aggregate state, which is one
    row per employee with strikes.
    """
    def write(batch: DataFrame, batch_id: int) -> None:
        write_parquet(batch, result_path)

    counting = (strike_counts(_message_stream(spark, source_dir, files_per_batch), employees)
                .writeStream.outputMode("complete").foreachBatch(write)
                .option("checkpointLocation", checkpoint).trigger(availableNow=True))
    with few_partitions(spark):
        counting.start().awaitTermination()


def merge_strike_counts(seed: DataFrame, counts: DataFrame) -> DataFrame:
    """Upsert streamed counts into the seeded strike table: one row per employee in either."""
    return (seed.select("emp_id", F.col("strike_count").alias("_seed"))
            .join(counts.select("emp_id", F.col("strike_count").alias("_count")), "emp_id", "full_outer")
            .select("emp_id", F.coalesce("_count", F.lit(0)).cast("bigint").alias("strike_count")))


def flagged_in_time(messages: DataFrame, lateness: str = "2 hours") -> DataFrame:
    """Flagged messages received at most ``lateness`` after they were sent, with their hour and UTC day.

    Each row is judged by its own two times, so a message dated ahead neither ends the hours before it
    nor makes others late.
    """
    hour = F.timestamp_micros(F.floor(F.unix_micros("ts") / F.lit(MICROS_PER_HOUR)) * F.lit(MICROS_PER_HOUR))
    return (messages.where((F.col("flagged") == F.lit(True)) & F.col("message_id").isNotNull()
                           & (F.col("received_at") <= F.col("ts") + F.expr(f"INTERVAL {lateness}")))
            .select("message_id", hour.alias("window_start"), utc_date("ts").alias("day")))


def count_flagged(batch: DataFrame, root: str) -> None:
    """Add one batch to the counted ids under ``root`` and recount the hours of the days it touches.

    An id stays stored with its hour, so a copy counts once however late it is delivered again.
    """
    rows = flagged_in_time(batch).distinct().persist()
    if not rows.isEmpty():
        with quick_listing(batch.sparkSession):
            merge_into_partitions(rows, f"{root}/ids", ["message_id", "window_start"], ["day"])
            ids = batch.sparkSession.read.schema(rows.schema).parquet(f"{root}/ids")
            counts = (ids.join(rows.select("day").distinct(), "day", "left_semi")
                      .groupBy("day", "window_start").agg(F.count(F.lit(1)).alias("flagged_count")))
            replace_partitions(counts.hint("rebalance", "day"), f"{root}/windows", ["day"])
    rows.unpersist()


def flagged_windows_stream(spark: SparkSession, source_dir: str, root: str, checkpoint: str,
                           files_per_batch: int | None = None) -> None:
    """Maintain the hourly table: each batch replaces the days whose messages it brings.

    Hours that no message can reach any more are never read again.
    """
    query = (_message_stream(spark, source_dir, files_per_batch)
             .writeStream.foreachBatch(lambda batch, batch_id: count_flagged(batch, root))
             .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())
    query.awaitTermination()


def read_flagged_windows(spark: SparkSession, root: str) -> DataFrame:
    """The maintained hourly table as (window_start, flagged_count); empty before the first flagged message."""
    if not path_exists(spark, f"{root}/windows"):
        return spark.createDataFrame([], "window_start timestamp, flagged_count long")
    return spark.read.parquet(f"{root}/windows").select("window_start", "flagged_count")


def leave_status_merge(batch: DataFrame, table_path: str) -> None:
    """Merge one batch of leave versions into the table partitioned by leave year."""
    spark = batch.sparkSession
    rows = batch.where(F.col("emp_id").isNotNull() & F.col("leave_date").isNotNull())
    incoming = latest_per_key(rows, ["emp_id", "leave_date"], ["seq", "status"]) \
        .withColumn("leave_year", F.year("leave_date")).persist()
    if incoming.isEmpty():
        incoming.unpersist()
        return
    cols = ["emp_id", "leave_date", "seq", "status", "leave_year"]
    try:
        current = spark.read.parquet(table_path).join(incoming.select("leave_year").distinct(), "leave_year", "left_semi")
        merged = upsert_latest(current.select(*cols), incoming.select(*cols), ["emp_id", "leave_date"],
                               ["seq", "status"], ["leave_year"])
    except AnalysisException:
        merged = incoming.select(*cols)
    replace_partitions(merged.checkpoint(eager=True), table_path, ["leave_year"])
    incoming.unpersist()


def leave_status_stream(spark: SparkSession, source_dir: str, table_path: str, checkpoint: str,
                        files_per_batch: int | None = None, fmt: str = "parquet") -> None:
    """Merge every available leave file into the leave table, then stop."""
    reader = spark.readStream.schema(LEAVE_SCHEMA).options(**KEEP_OLD_FILES)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", str(files_per_batch))
    query = (reader.format(fmt).load(source_dir).writeStream
             .foreachBatch(lambda batch, batch_id: leave_status_merge(batch, table_path))
             .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())
    query.awaitTermination()


def read_leave_table(spark: SparkSession, table_path: str) -> DataFrame:
    """The maintained leave table."""
    return spark.read.parquet(table_path).select("emp_id", "leave_date", "status", "seq")
