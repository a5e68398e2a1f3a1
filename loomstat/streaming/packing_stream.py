"""Poems packed as their words arrive, late and repeated words included.

Spark's aggregation state keeps each poem's words in blocks of neighbouring keys.  A
micro-batch hands out only the blocks that it changed, and these replace their stored
versions.  A late word changes its own block alone: words are put in order, numbered and
packed when the lines are read, so no later line has to be written again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from loomstat.operators.packing import pack_numbered
from loomstat.plans.chain_jobs import append_tokens
from loomstat.streaming.sinks import latest_by_key, upsert_writer

BLOCK_KEYS = ["poem", "block"]


def start_packing(words: DataFrame, checkpoint: str, table: str, block_width: int = 1000,
                  available_now: bool = True, compact_every: int = 8) -> StreamingQuery:
    """Keep the words of a stream ``poem, seq, arrival_id, word`` in blocks of ``block_width`` values of ``seq``.

    Copies of a word that was delivered before change nothing, and null words are skipped.
    A poem that holds most words has many blocks, so its state is spread over all tasks.
    """
    block = F.floor(F.col("seq") / block_width).alias("block")
    blocks = words.where(F.col("word").isNotNull()).groupBy("poem", block).agg(
        F.collect_set(F.struct("seq", "arrival_id", "word")).alias("words"))
    writer = blocks.writeStream.outputMode("update").option("checkpointLocation", checkpoint)
    writer = writer.foreachBatch(upsert_writer(table, BLOCK_KEYS, compact_every))
    return (writer.trigger(availableNow=True) if available_now else writer).start()


def read_packed(spark: SparkSession, table: str, base: DataFrame | None = None) -> DataFrame | None:
    """Current ``poem, line_no, line, n_words`` of every poem that the stream brought words for.

    ``base`` (``poem, pos, word``) holds tokens that stand before a poem's streamed words.
    """
    blocks = latest_by_key(spark, table, BLOCK_KEYS)
    if blocks is None:
        return None
    words = blocks.select("poem", F.inline("words"))
    if base is not None:
        base = base.join(blocks.select("poem").distinct(), "poem", "left_semi")
    return pack_numbered(append_tokens(base, words, ["seq", "arrival_id"]), ["poem"], "_pos", "token")
