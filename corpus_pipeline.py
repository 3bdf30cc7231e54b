"""Prepares a training corpus from documents: filter, deduplicate, decontaminate, mask and pack."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.llm import decontamination, near_duplicates, packing, secret_scan, toxicity
from starmart.llm.storage import stored


def drop_toxic(spark: SparkSession, docs: DataFrame, source: str) -> DataFrame:
    """Drop documents that the toxicity classifier rejects; rows without an id are kept."""
    scores = toxicity.score_toxicity(docs, spark.read.parquet(f"{source}/labels.parquet"))
    return docs.join(scores.filter("predicted = 1").select("doc_id").distinct(), "doc_id", "left_anti").select(*docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, source: str) -> DataFrame:
    """Keep one document of each class of near duplicates: the one with the least id."""
    classes = near_duplicates.link_near_duplicates(docs)
    repeats = classes.filter("doc_id != class_id").select("doc_id").distinct()
    return docs.join(repeats, "doc_id", "left_anti").select(*docs.columns)


def drop_contaminated(spark: SparkSession, docs: DataFrame, source: str) -> DataFrame:
    """Drop documents that hold a passage of the benchmark."""
    found = decontamination.find_contamination(docs, spark.read.parquet(f"{source}/benchmark.parquet"))
    return docs.join(found.filter("contaminated").select("doc_id").distinct(), "doc_id", "left_anti").select(*docs.columns)


def mask_secrets(spark: SparkSession, docs: DataFrame, source: str) -> DataFrame:
    """Mask secrets in the texts; every document stays, and n_chars follows its text."""
    # The other columns travel as one, so that none can clash with what the scan adds.
    found = secret_scan.scan(docs.select(F.struct(*(c for c in docs.columns if c != "text")).alias("row"), "text"))
    length = F.when(F.size("secrets") > 0, F.length("masked")).otherwise(F.col("row.n_chars")).cast("long")
    changed = {"text": F.col("masked"), "n_chars": length}
    masked = found.withColumn("masked", secret_scan.mask(F.col("text"), F.col("secrets")))
    return masked.select(*(changed.get(c, F.col("row")[c]).alias(c) for c in docs.columns))


def pack(spark: SparkSession, docs: DataFrame, source: str) -> DataFrame:
    """Pack the documents into training sequences."""
    return packing.pack_documents(docs, packing.default_tokenizer())


#: The stages in order; each gets what the one before it kept.
STAGES = [
    ("toxicity", drop_toxic),
    ("near duplicates", drop_near_duplicates),
    ("benchmark decontamination", drop_contaminated),
    ("secret scans", mask_secrets),
    ("packing", pack),
]


def run(spark: SparkSession, source: str) -> DataFrame:
    """Apply all stages to the documents in a source folder, writing what each stage returns."""
    docs = spark.read.parquet(f"{source}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, source), name.replace(" ", "-"))
    return docs
