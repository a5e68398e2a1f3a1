"""Word requests answered as they arrive, against stored pages.

Page text is extracted once into a word table; each micro-batch of requests
joins to it (a stream-static join), so no page is parsed per request.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from loomstat.functions.text import raw_tokens
from loomstat.operators import pages as P
from loomstat.streaming.sinks import latest_by_key, upsert_writer


def store_page_words(pages: DataFrame, path: str) -> DataFrame:
    """Parse every page once and store its word index ``page_id, pos, word``; returns the stored table."""
    P.page_words(P.page_text(pages)).write.mode("overwrite").parquet(path)
    return pages.sparkSession.read.parquet(path)


def store_page_counts(page_words: DataFrame, path: str) -> DataFrame:
    """Store ``page_id, n_words`` of a word index, so that no micro-batch has to count it again."""
    P.page_word_counts(page_words).write.mode("overwrite").parquet(path)
    return page_words.sparkSession.read.parquet(path)


def answer_stream(requests: DataFrame, page_words: DataFrame, page_counts: DataFrame | None = None) -> DataFrame:
    """Requests (streaming) with their ``word``, by the n-th-word rules; both joins are
    stream-static joins against the stored word index and its per-page counts."""
    return P.answer_requests(requests, page_words, page_counts)


def start_answers(requests: DataFrame, page_words: DataFrame, checkpoint: str, out: str,
                  available_now: bool = True, page_counts: DataFrame | None = None) -> StreamingQuery:
    """Append ``request_id, page_id, n, word`` to a Parquet folder, exactly once per request."""
    answers = answer_stream(requests, page_words, page_counts).select("request_id", "page_id", "n", "word")
    writer = (answers.writeStream.format("parquet").outputMode("append")
              .option("path", out).option("checkpointLocation", checkpoint))
    return (writer.trigger(availableNow=True) if available_now else writer).start()


def read_answers(spark: SparkSession, out: str) -> DataFrame:
    return spark.read.parquet(out)


def store_page_states(pages: DataFrame, path: str) -> DataFrame:
    """Parse every page once and store ``page_id, fault, n_words``: why a page offers no word (null: it does), and how many."""
    n_words = F.size(raw_tokens("text"))
    texts = P.page_text(pages.where(F.col("html").isNotNull())).select(
        "page_id", F.when(F.col("text").isNull(), "no article").when(n_words == 0, "no words").alias("fault"), n_words.alias("n_words"))
    missing = pages.where(F.col("html").isNull()).select("page_id", F.lit("not fetched").alias("fault"), F.lit(0).alias("n_words"))
    texts.unionByName(missing).write.mode("overwrite").parquet(path)
    return pages.sparkSession.read.parquet(path)


def request_outcomes(requests: DataFrame, page_states: DataFrame) -> DataFrame:
    """``hour, outcome`` of every request: a word of its page, or the first reason for the fallback.

    ``hour`` is the start of the UTC hour of ``requested_at``, whatever the session's time zone.
    """
    states = page_states.select("page_id", F.lit(True).alias("known"), "fault", "n_words")
    outcome = (F.when(F.col("known").isNull(), "no page").when(F.col("fault").isNotNull(), F.col("fault"))
               .when(F.col("n").isNull(), "no number").when(F.col("n").between(1, F.col("n_words")), "nth word")
               .otherwise("last word"))
    hour = F.timestamp_seconds(F.floor(F.unix_seconds("requested_at") / 3600) * 3600)
    return requests.select("requested_at", "page_id", "n").join(states, "page_id", "left").select(
        hour.alias("hour"), outcome.alias("outcome"))


def start_outcome_counts(requests: DataFrame, page_states: DataFrame, checkpoint: str, table: str,
                         available_now: bool = True, compact_every: int = 8) -> StreamingQuery:
    """Keep ``hour, outcome, n_requests`` current; a late request counts in its own hour."""
    counts = request_outcomes(requests, page_states).groupBy("hour", "outcome").agg(F.count(F.lit(1)).alias("n_requests"))
    writer = counts.writeStream.outputMode("update").option("checkpointLocation", checkpoint)
    writer = writer.foreachBatch(upsert_writer(table, ["hour", "outcome"], compact_every))
    return (writer.trigger(availableNow=True) if available_now else writer).start()


def read_outcome_counts(spark: SparkSession, table: str) -> DataFrame | None:
    return latest_by_key(spark, table, ["hour", "outcome"])
