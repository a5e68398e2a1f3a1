"""Running word counts, character totals and the top-words report over a line stream."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from loomstat.operators.characters import line_and_char_totals
from loomstat.operators.words import top_words, word_counts
from loomstat.streaming.sinks import latest_by_key, latest_snapshot, snapshot_writer, upsert_writer, write_epoch


def start_word_counts(lines: DataFrame, checkpoint: str, table: str, normalize: bool = True,
                      available_now: bool = True, compact_every: int = 8) -> StreamingQuery:
    """Keep ``word, n`` current; each micro-batch appends the counts that changed,
    and every ``compact_every`` epochs the log is compacted into a snapshot."""
    counts = word_counts(lines, normalize=normalize)
    writer = counts.writeStream.outputMode("update").option("checkpointLocation", checkpoint)
    writer = writer.foreachBatch(upsert_writer(table, ["word"], compact_every))
    return (writer.trigger(availableNow=True) if available_now else writer).start()


def read_word_counts(spark: SparkSession, table: str) -> DataFrame | None:
    return latest_by_key(spark, table, ["word"])


def start_char_totals(lines: DataFrame, checkpoint: str, table: str, available_now: bool = True) -> StreamingQuery:
    """Keep ``n_lines, n_chars`` current; each micro-batch writes the running totals."""
    totals = line_and_char_totals(lines)
    writer = totals.writeStream.outputMode("complete").option("checkpointLocation", checkpoint)
    writer = writer.foreachBatch(snapshot_writer(table))
    return (writer.trigger(availableNow=True) if available_now else writer).start()


def read_char_totals(spark: SparkSession, table: str) -> DataFrame | None:
    return latest_snapshot(spark, table)


def start_top_words(lines: DataFrame, checkpoint: str, table: str, k: int = 100,
                    available_now: bool = True) -> StreamingQuery:
    """Replace the top-k report (``rank, word, n, line``) after each micro-batch.

    The running counts live in the aggregation state, which hands out only the words
    that a micro-batch changed.  Counts never fall, so a word outside the last report
    can enter the next one only by changing: ranking the changed words and the last
    report's k rows is exact, and the work follows the micro-batch, not the vocabulary.
    """

    def replace_report(changed: DataFrame, epoch_id: int) -> None:
        last = latest_snapshot(changed.sparkSession, table, before=epoch_id)
        if last is not None:  # a changed word's new count is the higher one
            changed = changed.unionByName(last.select("word", "n")).groupBy("word").agg(F.max("n").alias("n"))
        write_epoch(top_words(changed, k), table, epoch_id)

    writer = word_counts(lines).writeStream.outputMode("update").option("checkpointLocation", checkpoint)
    writer = writer.foreachBatch(replace_report)
    return (writer.trigger(availableNow=True) if available_now else writer).start()


def read_top_words(spark: SparkSession, table: str) -> DataFrame | None:
    return latest_snapshot(spark, table)
