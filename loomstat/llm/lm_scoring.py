"""Score texts by how likely language models find them.

Two models are learned from the same training documents: word frequencies, and a
small causal self-attention model over subword ids.

- Word counts are a grouped count over all training documents, stored as a table.
  The frequent words travel to the scoring tasks; counts of all other words are
  joined to the documents that hold them.
- Every text is encoded once.  Its subword ids are stored and read again for their
  counts, for training and for scoring.
- The attention weights start from a small sample.  Then they learn from all
  training documents in one pass of several steps: in each, tasks sum the
  gradients over their share of the step's documents.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from loomstat.llm.attention_model import AttentionModel, gradient_sums, train_attention_model, train_on_sums
from loomstat.llm.rows import arrow_batches, arrow_rows
from loomstat.llm.word_tokens import WordTokens, tokenizer_path
from loomstat.session import scratch_dir
from loomstat.sources.tables import read_table

#: Counts of this many of the most frequent words are sent to every task.
FREQUENT_WORDS = 200_000
#: Distinct words a counting task holds before it hands them on.
HELD_WORDS = 300_000
#: Documents that the attention weights start from, at most.
SAMPLE_DOCUMENTS = 1_500
#: Steps in which the pass over all training documents is made.
PASS_STEPS = 16
#: Summed gradients travel in slices of this many values.
SLICE = 65_536
_LOWER = bytes(b + 32 if 65 <= b <= 90 else b for b in range(256))
#: Counted once per document, after its last word.
END = b""


def words_of(text: str | None) -> list[bytes]:
    """Words between ASCII white space, A to Z in lower case, then the end mark."""
    return [*(text or "").encode("utf-8", "surrogatepass").translate(_LOWER).split(), END]


def count_words(texts: DataFrame) -> DataFrame:
    """``word`` (UTF-8) and ``count`` over a one-column table of texts."""

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def counted() -> Iterator[tuple]:
            held: Counter = Counter()
            for (text,) in arrow_rows(batches):
                held.update(words_of(text))
                if len(held) > HELD_WORDS:
                    yield from held.items()
                    held.clear()
            yield from held.items()

        yield from arrow_batches(counted(), pa.schema([("word", pa.binary()), ("count", pa.int64())]), max_rows=65536)

    return texts.mapInArrow(count, "word binary, count long").groupBy("word").agg(F.sum("count").alias("count"))


def id_type(tokens: WordTokens) -> str:
    """The numpy type that stored ids have."""
    return "<u2" if tokens.size <= 1 << 16 else "<u4"


def _encoded(docs: DataFrame, frequent: dict[bytes, int], tokenizer: str) -> DataFrame:
    """Per row of ``doc_id, held_out, text``: subword ids, training step (-1: none), frequent words' counts and its other words."""
    shared = docs.sparkSession.sparkContext.broadcast(frequent)
    rest = pa.list_(pa.struct([("word", pa.binary()), ("times", pa.int64())]))
    schema = pa.schema([
        ("doc_id", pa.int64()), ("held_out", pa.bool_()), ("step", pa.int32()), ("n_tokens", pa.int64()),
        ("n_frequent", pa.int64()), ("frequent_log10", pa.float64()), ("rest", rest), ("ids", pa.binary())])

    def encode(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        logs = {word: math.log10(count + 0.5) for word, count in shared.value.items()}
        tokens = WordTokens.load(tokenizer)
        kind = id_type(tokens)

        def encoded() -> Iterator[tuple]:
            for doc_id, held_out, step, text in arrow_rows(batches):
                words = words_of(text)
                found = list(map(logs.get, words))
                others = Counter(word for word, log in zip(words, found) if log is None)
                known = [log for log in found if log is not None]
                yield (doc_id, held_out, step, len(words), len(known), sum(known), [{"word": w, "times": n} for w, n in others.items()],
                       np.frombuffer(tokens.encode(text or ""), "<u4").astype(kind).tobytes())

        yield from arrow_batches(encoded(), schema, max_rows=512)

    step = F.when(~F.col("held_out"), F.pmod(F.xxhash64("doc_id"), F.lit(PASS_STEPS))).otherwise(-1).cast("int")
    return docs.select("doc_id", "held_out", step.alias("step"), "text").mapInArrow(
        encode, "doc_id long, held_out boolean, step int, n_tokens long, n_frequent long, frequent_log10 double, "
                "rest array<struct<word:binary,times:long>>, ids binary")


def count_ids(training: DataFrame, tokens: WordTokens) -> np.ndarray:
    """Counts of all subword ids in the column ``ids``, and of its rows, each of which has an end mark, last."""
    size, kind = tokens.size, id_type(tokens)

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros(size + 1, np.int64)
        for batch in batches:
            sums[:-1] += np.bincount(np.frombuffer(b"".join(batch.column(0).to_pylist()), kind), minlength=size)
            sums[-1] += batch.num_rows
        found = np.flatnonzero(sums)
        yield from arrow_batches(zip(found.tolist(), sums[found].tolist()), pa.schema([("id", pa.int64()), ("count", pa.int64())]))

    counts = np.zeros(size + 1)
    for i, n in training.select("ids").mapInArrow(count, "id long, count long").groupBy("id").agg(F.sum("count")).collect():
        counts[i] = n
    return counts


def train_on_all(encoded: DataFrame, model: AttentionModel, kind: str) -> None:
    """Improve the model in place with one pass over all rows of ``step, ids``."""
    spark = encoded.sparkSession
    slices = pa.schema([("slice", pa.int32()), ("sums", pa.binary())])

    def summed(step: int, current: AttentionModel) -> np.ndarray:
        shared = spark.sparkContext.broadcast(current)

        def add_texts(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            total = gradient_sums(shared.value, (np.frombuffer(ids, kind) for (ids,) in arrow_rows(batches)))
            if total[-1]:
                parts = np.split(total.astype("<f4"), range(SLICE, len(total), SLICE))
                yield from arrow_batches(((i, part.tobytes()) for i, part in enumerate(parts)), slices)

        def add_slices(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            totals: dict[int, np.ndarray] = {}
            for i, sums in arrow_rows(batches):
                totals[i] = totals.get(i, 0) + np.frombuffer(sums, "<f4").astype("<f8")
            yield from arrow_batches(((i, total.tobytes()) for i, total in totals.items()), slices)

        rows = encoded.where(F.col("step") == step).select("ids").mapInArrow(add_texts, "slice int, sums binary") \
            .repartition("slice").mapInArrow(add_slices, "slice int, sums binary").collect()
        shared.unpersist()
        return np.concatenate([np.frombuffer(r.sums, "<f8") for r in sorted(rows, key=lambda r: r.slice)] or [np.zeros(1)])

    train_on_sums(model, summed, PASS_STEPS)


def _scored(encoded: DataFrame, model: AttentionModel, kind: str) -> DataFrame:
    """The rows without their ids and other words, but with the attention model's ``score``."""
    shared = encoded.sparkSession.sparkContext.broadcast(model)

    def score(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = (np.frombuffer(ids.as_py(), kind) for ids in batch.column("ids"))
            yield batch.drop_columns(["ids"]).append_column("score", pa.array(shared.value.log10_probabilities(texts)))

    return encoded.select("doc_id", "held_out", "n_tokens", "n_frequent", "frequent_log10", "ids").mapInArrow(
        score, "doc_id long, held_out boolean, n_tokens long, n_frequent long, frequent_log10 double, score double")


def score_texts(docs: DataFrame, held_out: Column, *, id_col: str = "doc_id", text_col: str = "text",
                tokenizer: str | None = None) -> DataFrame:
    """Score every whole text with models learned from the rows where ``held_out`` is false.

    Columns: the id, ``held_out``, ``n_tokens`` (words and the end mark), ``n_known``
    (tokens seen in training), ``train_tokens``, ``base_score`` (log10 probability by
    word frequencies, half a count added to each word) and ``score`` (log10
    probability by the attention model).  Null and empty texts consist of the end
    mark.  Without training rows every word is unknown and ids are equally likely.
    Ids are expected to be unique.
    """
    spark, path = docs.sparkSession, tokenizer_path(tokenizer)

    def stored(df: DataFrame, name: str, *by: str) -> DataFrame:
        out = scratch_dir(spark, name)
        df.write.partitionBy(*by).option("compression", "zstd").parquet(out)
        return spark.read.schema(df.schema).parquet(out)

    texts = docs.select(F.col(id_col).cast("long").alias("doc_id"), held_out.alias("held_out"), F.col(text_col).alias("text"))
    training = texts.where("not held_out")
    words = stored(count_words(training.select("text")), "word-counts")
    totals = words.agg(F.coalesce(F.sum("count"), F.lit(0)).alias("n"), F.count("*").alias("v")).first()
    frequent = {bytes(r.word): r["count"] for r in
                words.orderBy(F.desc("count"), "word").limit(FREQUENT_WORDS).toLocalIterator()}
    encoded = stored(_encoded(texts, frequent, path), "encoded-texts", "step")
    learned, tokens = encoded.where("step >= 0"), WordTokens.load(path)
    kind = id_type(tokens)
    drawn = learned.select("doc_id").orderBy(F.xxhash64("doc_id"), "doc_id").limit(SAMPLE_DOCUMENTS)
    # the drawn ids are at most SAMPLE_DOCUMENTS rows
    sample = learned.join(F.broadcast(drawn), "doc_id").select("doc_id", "ids").orderBy("doc_id")
    sample = [np.frombuffer(row.ids, kind) for row in sample.toLocalIterator()]
    model = train_attention_model(sample, count_ids(learned, tokens))
    if sample:
        train_on_all(learned, model, kind)
    scored = stored(_scored(encoded, model, kind), "scored-texts")

    rest = encoded.select("doc_id", F.explode("rest").alias("r")).select("doc_id", "r.word", "r.times") \
        .join(words, "word", "left").groupBy("doc_id").agg(
            F.sum(F.when(F.col("count") > 0, F.col("times")).otherwise(0)).alias("rest_known"),
            F.sum(F.col("times") * F.log10(F.coalesce("count", F.lit(0)) + 0.5)).alias("rest_log10"))
    spread = float(np.log10(totals.n + 0.5 * (totals.v + 1)))
    return scored.join(rest, "doc_id", "left").select(
        F.col("doc_id").alias(id_col), "held_out", "n_tokens",
        (F.col("n_frequent") + F.coalesce("rest_known", F.lit(0))).alias("n_known"),
        F.lit(totals.n).cast("long").alias("train_tokens"),
        (F.col("frequent_log10") + F.coalesce("rest_log10", F.lit(0.0)) - F.col("n_tokens") * spread).alias("base_score"),
        "score")


def document_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Language-model scores of every document; a fifth of the documents, by a hash of the id, is held out of training."""
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 1
    return score_texts(read_table(spark, tables_dir, "documents"), held_out)
