"""Draw the documents that look most like a target collection.

A document's words, and runs of them, fall into hashed buckets.  Each bucket has a
gain: the logarithm of how much more common it is in the target than in the
documents.  A document's weight is its mean gain, and a repeatable random draw
with Gumbel noise turns the weights into a sample without replacement: the highest
sums of weight and noise are taken.

The two count arrays have one number per bucket, whatever the size of the input;
tasks add them up before they leave.  Scored rows get their exact ranks from a
radix sort spread over the cluster (:func:`radix_ranks`).
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterable, Iterator
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from loomstat.llm.rows import arrow_batches, arrow_rows
from loomstat.session import scratch_dir
from loomstat.sources.tables import read_table

#: Lower-case A to Z; ASCII characters other than letters and digits separate words.
_WORD_BYTES = bytes(b if b >= 128 else ord(chr(b).lower()) if chr(b).isalnum() else 32 for b in range(256))
DIGIT_BITS = 12
BLOCK_ROWS = 500_000


def features(text: bytes | None, max_words: int) -> tuple[int, list[bytes]]:
    """The number of words, and all runs of one to ``max_words`` words, repeats included."""
    words = (text or b"").translate(_WORD_BYTES).split()
    runs = list(words)
    for n in range(2, max_words + 1):
        runs.extend(map(b" ".join, zip(*(words[k:] for k in range(n)))))
    return len(words), runs


def _buckets_of(runs: list[bytes], buckets: int) -> np.ndarray:
    return np.fromiter(map(crc32, runs), np.uint32, len(runs)) % np.uint32(buckets)


def bucket_counts(texts: DataFrame, buckets: int, max_words: int) -> np.ndarray:
    """How many features of a table of one text column fall into each bucket."""

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(buckets, np.int64)
        for (text,) in arrow_rows(batches):
            total += np.bincount(_buckets_of(features(text, max_words)[1], buckets), minlength=buckets)
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(total[used])], ["bucket", "n"])

    rows = texts.mapInArrow(count, "bucket long, n long").groupBy("bucket").agg(F.sum("n").alias("n"))
    counts = np.zeros(buckets, np.int64)
    for bucket, n in rows.collect():  # at most one row per bucket
        counts[bucket] = n
    return counts


def bucket_gains(source: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Thousandths of the log ratio of each bucket's smoothed share in the target to that in the source."""
    above = (target + 1.0) * float(source.sum() + len(source))
    below = (source + 1.0) * float(target.sum() + len(target))
    return np.array([math.floor(1000 * math.log(ratio)) for ratio in above / below], np.int64)


def gumbel_noise(seed: int, key: int) -> int:
    """Thousandths of a Gumbel draw that depends on the seed and the key alone."""
    drawn = int(hashlib.sha256(f"{seed}:{key}".encode()).hexdigest()[:8], 16)
    return math.floor(-1000 * math.log(-math.log((drawn + 0.5) / 4294967296)))


def _pass(rows: DataFrame, digit: Column) -> DataFrame:
    """One stable counting-sort pass: new places ``pos_`` by digit, then by old place.

    ``block_`` cuts the old places into stretches of bounded size.  Rows of one digit
    and stretch move together: what precedes them is the sum of all counts of smaller
    digits and of the same digit in earlier stretches.
    """
    rows = rows.withColumn("digit_", digit)
    counts = rows.groupBy("digit_", "block_").agg(F.count("*").alias("n"))
    earlier = Window.partitionBy("digit_").orderBy("block_").rowsBetween(Window.unboundedPreceding, -1)
    # one row per digit value, 4096 at most
    smaller = Window.orderBy("digit_").rowsBetween(Window.unboundedPreceding, -1)
    digits = counts.groupBy("digit_").agg(F.sum("n").alias("n")).select(
        "digit_", F.coalesce(F.sum("n").over(smaller), F.lit(0)).alias("smaller"))
    offsets = counts.select("digit_", "block_", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("earlier")) \
        .join(F.broadcast(digits), "digit_")
    place = F.row_number().over(Window.partitionBy("digit_", "block_").orderBy("pos_")) - 1
    return rows.withColumn("place_", place).join(offsets, ["digit_", "block_"]) \
        .withColumn("pos_", F.col("smaller") + F.col("earlier") + F.col("place_")) \
        .withColumn("block_", F.floor(F.col("pos_") / BLOCK_ROWS)) \
        .drop("digit_", "place_", "smaller", "earlier")


def radix_ranks(rows: DataFrame, keys: list[str], name: str = "rank") -> DataFrame:
    """Add each row's rank, from 1, in ascending order of whole-number ``keys`` without nulls.

    A least-significant-digit radix sort: one stable counting-sort pass for every
    twelve bits in which the values of a key differ, from the last key to the first.
    Every pass is stored, so a lost executor repeats part of one pass only.  Equal
    rows get different ranks.
    """
    spark = rows.sparkSession
    found = rows.agg(F.count("*"), *(f(k) for k in keys for f in (F.min, F.max))).first()
    blocks = max(1, -(-found[0] // BLOCK_ROWS))
    rows = rows.withColumn("pos_", F.lit(0).cast("long")).withColumn("block_", F.pmod(F.xxhash64(*keys), F.lit(blocks)))
    for i in reversed(range(len(keys) if found[0] else 0)):
        low, high = found[1 + 2 * i], found[2 + 2 * i]
        if high - low < 1 << 63:
            value, bits = F.col(keys[i]) - low, (high - low).bit_length()
        else:  # in unsigned order, with the sign bit turned
            value, bits = F.col(keys[i]).bitwiseXOR(F.lit(-1 << 63)), 64
        for shift in range(0, max(bits, 1), DIGIT_BITS):
            path = scratch_dir(spark, "radix-pass")
            _pass(rows, F.shiftrightunsigned(value, shift).bitwiseAND((1 << DIGIT_BITS) - 1)).write.parquet(path)
            rows = spark.read.parquet(path)
    return rows.withColumn(name, F.col("pos_") + 1).drop("pos_", "block_")


def importance_sample(docs: DataFrame, target: DataFrame, *, id_col: str = "doc_id", text_col: str = "text",
                      target_text_col: str = "text", max_words: int = 1, buckets: int = 10_000, percent: int = 10,
                      min_words: int = 20, seed: int = 2024) -> DataFrame:
    """One row per document: the id, ``n_features``, ``weight``, ``score`` and ``rank``.

    Of the documents with ``min_words`` words or more, ``percent`` per cent are drawn,
    rounded down; ``rank`` counts them from 1, best score first, ties by smaller id, and
    is null for all others.  Null and empty texts have no features and weight 0.  A
    null id has no score and is never drawn.  Rows with equal ids are drawn each by
    itself.  An empty target or table of documents gives every bucket a finite gain.
    """
    texts = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).cast("binary").alias("text"))
    gains = bucket_gains(
        bucket_counts(texts.select("text"), buckets, max_words),
        bucket_counts(target.select(F.col(target_text_col).cast("binary")), buckets, max_words))
    schema = pa.schema([("id", pa.int64()), ("n_features", pa.int64()), ("weight", pa.int64()), ("score", pa.int64()),
                        ("enough", pa.bool_())])

    def score(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def scored() -> Iterator[tuple]:
            for doc_id, text in arrow_rows(batches):
                n_words, runs = features(text, max_words)
                weight = int(gains[_buckets_of(runs, buckets)].sum()) // max(len(runs), 1)
                drawn = None if doc_id is None else weight + gumbel_noise(seed, doc_id)
                yield doc_id, len(runs), weight, drawn, n_words >= min_words and doc_id is not None

        yield from arrow_batches(scored(), schema)

    spark = docs.sparkSession
    path = scratch_dir(spark, "importance-scores")
    texts.mapInArrow(score, "id long, n_features long, weight long, score long, enough boolean").write.parquet(path)
    rows = spark.read.parquet(path)
    able = rows.where("enough")
    n_drawn = able.count() * percent // 100
    ranked = radix_ranks(able.withColumn("below", -F.col("score")), ["below", "id"])
    result = ranked.withColumn("rank", F.when(F.col("rank") <= n_drawn, F.col("rank"))).drop("below") \
        .unionByName(rows.where("not enough").withColumn("rank", F.lit(None).cast("long")))
    return result.select(F.col("id").alias(id_col), "n_features", "weight", "score", "rank")


def benchmark_like_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The tenth of the documents table that most resembles the benchmark, by single words."""
    return importance_sample(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "benchmark"))
