"""Turn raw documents into packed training sequences.

Toxic documents go first, then all but one document of each near-duplicate group, then documents
that hold benchmark passages.  Personal data in the rest is masked, and the texts are tokenized and
packed.  Each stage takes the documents its predecessor kept and returns documents with the same
columns; only the last one returns packed pieces.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyspark.llm.decontamination import benchmark_overlap
from tallyspark.llm.near_duplicates import near_duplicates
from tallyspark.llm.packing import pack_texts
from tallyspark.llm.personal_data import masked, personal_data
from tallyspark.llm.storage import Workspace
from tallyspark.llm.toxicity import THRESHOLD, train, with_toxicity


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that a model fitted on the labels table scores below the threshold."""
    name = "_".join(["toxicity", *docs.columns])
    scored = with_toxicity(docs, train(docs, spark.read.parquet(f"{sf_dir}/labels.parquet")), name)
    return scored.where(F.col(name) < THRESHOLD).drop(name)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One row of each group: that with the smallest id, or any of several with it."""
    work = Workspace(spark, "corpus-pipeline")
    rows, number = numbered(docs, work)
    groups = near_duplicates(rows.select(F.col(number).alias("doc_id"), "text"))
    groups = work.save(groups.select(F.col("doc_id").alias(number), "component_id"), "groups")
    large = groups.groupBy("component_id").count().where("count > 1").select("component_id")
    members = work.save(groups.join(large, "component_id").join(rows.select(number, "doc_id"), number), "members")
    first = members.groupBy("component_id").agg(F.min(F.struct(F.col("doc_id").isNull(), "doc_id", number))[number].alias(number))
    return without(rows, members.join(first, number, "left_anti"), number, work)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents of which benchmark passages make up less than a twentieth."""
    work = Workspace(spark, "corpus-pipeline")
    rows, number = numbered(docs, work)
    overlap = benchmark_overlap(rows.select(F.col(number).alias("doc_id"), "text"), spark.read.parquet(f"{sf_dir}/benchmark.parquet"))
    return without(rows, overlap.where("contaminated").select(F.col("doc_id").alias(number)), number, work)


def mask_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, with personal data replaced by its kind and the text length brought up to date."""
    clean = F.col("_row.text"), F.col("spans")
    found = personal_data(docs.select("text", F.struct(*docs.columns).alias("_row")), ["_row"]).withColumn("_text", masked(*clean))
    columns = {name: F.col(f"_row.`{name}`") for name in docs.columns} | {"text": F.col("_text")}
    if "n_chars" in columns:
        columns["n_chars"] = F.when(F.size("spans") > 0, F.length("_text").cast(docs.schema["n_chars"].dataType)).otherwise(F.col("_row.n_chars"))
    return found.select(*[column.alias(name) for name, column in columns.items()])


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pieces of the tokenized documents with their places in packed sequences."""
    return pack_texts(docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("near duplicates", drop_near_duplicates),
    ("decontamination", drop_contaminated),
    ("personal data", mask_personal_data),
    ("packing", pack_sequences),
]


def numbered(docs: DataFrame, work: Workspace) -> tuple[DataFrame, str]:
    """``docs`` with a number for each row, and the name of that column.  Ids can be null or repeat,
    so they cannot tell rows apart.  The numbers are stored, so that every later read sees the same."""
    name = "_".join(["row", *docs.columns])
    return work.save(docs.withColumn(name, F.monotonically_increasing_id()), "rows"), name


def without(rows: DataFrame, rejected: DataFrame, number: str, work: Workspace) -> DataFrame:
    """``rows`` less those whose number is in ``rejected``, and without the numbers; the rejected ones
    are stored first, so that Spark knows how many there are when it plans the join."""
    return rows.join(work.save(rejected.select(number), "rejected"), number, "left_anti").drop(number)


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents table, each on the stored result of the one before."""
    work = Workspace(spark, "corpus-pipeline")
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = work.save(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
