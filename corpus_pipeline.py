"""Prepare a documents table for language-model training, stage by stage.

Each stage takes the documents that the one before it kept and returns those that
it keeps, with the same columns; the last returns packed training sequences.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loomstat.llm.decontamination import find_contamination
from loomstat.llm.near_duplicates import group_near_duplicates
from loomstat.llm.packing import pack_documents
from loomstat.llm.secret_scan import example_findings, redact_secrets, train_forest
from loomstat.llm.toxicity import score_toxicity, trained_on_labels
from loomstat.session import scratch_dir
from loomstat.sources.tables import read_table


def _with_rows(docs: DataFrame) -> DataFrame:
    """The id, the text and, as one column, the whole row, so that no other column's name can clash with a result's."""
    return docs.select("doc_id", "text", F.struct("*").alias("row"))


def drop_toxic(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that the classifier gives less than an even chance of being toxic."""
    scored = score_toxicity(_with_rows(docs), trained_on_labels(spark, docs, tables_dir), keep=("row",))
    return scored.where("score < 0.5").select("row.*")


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """The document with the smallest id of each group of near duplicates."""
    path = scratch_dir(spark, "duplicate-ids")
    group_near_duplicates(docs).where("doc_id != component_id").select("doc_id").write.parquet(path)
    return docs.join(spark.read.parquet(path), "doc_id", "left_anti").select(*docs.columns)


def drop_contaminated(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that share no passage with a benchmark item."""
    found = find_contamination(_with_rows(docs), read_table(spark, tables_dir, "benchmark"), keep=("row",))
    return found.where("n_hit = 0").select("row.*")


def mask_secrets(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """All documents, with credentials in their texts masked and the character count brought up to date."""
    masked = redact_secrets(docs, train_forest(example_findings(spark)), path_col="source")
    return masked.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)).select(*docs.columns)


def pack(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Training sequences: pieces of documents with their token ids."""
    return pack_documents(docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_contaminated),
    ("secrets", mask_secrets),
    ("packing", pack),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All stages over the documents table; each stage's result is stored and read again by the next."""
    docs = read_table(spark, tables_dir, "documents")
    for name, stage in STAGES:
        path = scratch_dir(spark, f"pipeline-{name}")
        stage(spark, docs, tables_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
