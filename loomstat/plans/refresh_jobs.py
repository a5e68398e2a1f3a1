"""Stored results that are brought up to date with new input instead of being computed again."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loomstat.functions.text import normalized_tokens
from loomstat.session import hadoop_fs

LINE_KEY = ["file_path", "line_no"]


def committed_versions(spark: SparkSession, store: str, table: str = "counts") -> list[str]:
    """Names of the complete updates of a store, oldest first; ``table`` is what an update writes last."""
    fs, base = hadoop_fs(spark, f"{store.rstrip('/')}/{table}")
    if not fs.exists(base):
        return []
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path
    folders = [status.getPath() for status in fs.listStatus(base) if status.isDirectory()]
    return sorted(folder.getName() for folder in folders if fs.exists(path(folder, "_SUCCESS")))


def stored_word_counts(spark: SparkSession, store: str) -> DataFrame:
    """``word, n`` as of the latest update."""
    versions = committed_versions(spark, store)
    if not versions:
        return spark.createDataFrame([], "word string, n bigint")
    return spark.read.parquet(f"{store.rstrip('/')}/counts/{versions[-1]}")


def _newer_readings(lines: DataFrame, known: DataFrame | None) -> DataFrame:
    """The latest reading of every line that is new or later than the known one, with the value it replaces."""
    read = F.struct("ingested_at", "line_id")
    latest = lines.groupBy(*LINE_KEY).agg(F.max(read).alias("read"), F.max_by(F.struct("value"), read).alias("line"))
    latest = latest.select(*LINE_KEY, "read", F.col("line.value").alias("value"))
    if known is None:
        return latest.withColumn("replaced", F.lit(None).cast("string"))
    # only readings of lines that were read again leave this join
    before = known.join(latest.select(*LINE_KEY), LINE_KEY, "left_semi").groupBy(*LINE_KEY).agg(
        F.max("read").alias("old_read"), F.max_by(F.struct("value"), "read").alias("old"))
    return latest.join(before, LINE_KEY, "left").where(F.col("old_read").isNull() | (F.col("read") > F.col("old_read"))) \
        .select(*LINE_KEY, "read", "value", F.col("old.value").alias("replaced"))


def refresh_word_counts(lines: DataFrame, store: str) -> DataFrame:
    """Bring the word counts kept in the folder ``store`` up to date with readings of lines; returns ``word, n``.

    ``lines`` has ``file_path, line_no, line_id, ingested_at, value``.  Only the latest
    reading of a line counts (highest ``ingested_at``, then ``line_id``): its words are
    added and those of the reading it replaces are taken back, so nothing is counted
    twice when files are read again, and repeating an update changes nothing.

    An update stores the readings that it accepted and then the new counts; earlier
    readings stay as they are.  An update that failed before its counts were complete
    is ignored by later ones.  One update may run at a time.
    """
    spark, store = lines.sparkSession, store.rstrip("/")
    versions = committed_versions(spark, store)
    known = spark.read.parquet(*(f"{store}/readings/{name}" for name in versions)) if versions else None
    name = f"{len(versions) + 1:08d}-{uuid.uuid4().hex[:8]}"
    _newer_readings(lines, known).write.parquet(f"{store}/readings/{name}")
    accepted = spark.read.parquet(f"{store}/readings/{name}")
    if versions and accepted.isEmpty():
        return stored_word_counts(spark, store)

    def words(column: str, change: int) -> DataFrame:
        return accepted.select(F.explode(normalized_tokens(column)).alias("word"), F.lit(change).cast("bigint").alias("n"))

    parts = stored_word_counts(spark, store).unionByName(words("value", 1)).unionByName(words("replaced", -1))
    parts.groupBy("word").agg(F.sum("n").alias("n")).where("n > 0").write.parquet(f"{store}/counts/{name}")
    return stored_word_counts(spark, store)
