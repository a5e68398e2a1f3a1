"""Toxicity scores from a linear classifier over character n-grams.

The features of a text are the rates of its character n-grams, lower-cased and
hashed to a fixed number of buckets.  Each is scaled by its naive Bayes log-count
ratio: how much more common the n-gram is in toxic than in other texts.  A
logistic regression is trained on the scaled features.  Only n-grams whose rate
differs clearly between the labels carry a weight.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loomstat.llm.rows import arrow_batches, arrow_rows
from loomstat.session import scratch_dir
from loomstat.sources.tables import read_table

BUCKET_BITS = 18
ORDERS = (3, 4, 5, 6)
#: Texts are cut into blocks of this many characters while their n-grams are hashed, to bound memory.
BLOCK = 1 << 20
#: Partitions that a training sample is counted in.
COUNT_PARTITIONS = 8
#: Totals are added up in tasks, in slices of this many values, and reach the driver once.
SLICE = 1 << 15
NO_BUCKETS = np.zeros(0, np.uint32)


def ngram_buckets(text: str | None) -> Iterator[np.ndarray]:
    """Bucket numbers of all character n-grams of a text, a block of text at a time."""
    data = np.frombuffer(f" {(text or '').lower()} ".replace("\n", " ").encode("utf-32-le", "replace"), "<u4")
    for start in range(0, len(data), BLOCK):
        block = data[start:start + BLOCK + max(ORDERS) - 1]
        rolled = block
        for order in range(2, max(ORDERS) + 1):
            if len(rolled) < 2:
                break
            rolled = rolled[:-1] * np.uint32(0x01000193) + block[order - 1:]
            if order in ORDERS:
                yield ((rolled ^ (rolled >> np.uint32(15))) * np.uint32(0x9E3779B1)) >> np.uint32(32 - BUCKET_BITS)


def rates(counts: np.ndarray, length: int) -> np.ndarray:
    """Feature values of n-gram counts in a text of ``length`` characters."""
    return np.log2(1 + 2000 * counts / (length + 200))


@dataclass(frozen=True)
class ToxicityModel:
    """A weight for each bucket (mostly 0) and a bias."""

    weights: np.ndarray
    bias: float

    def score(self, text: str | None) -> float:
        """Probability that a text is toxic; a null text counts as empty."""
        found = [b[self.weights[b] != 0] for b in ngram_buckets(text)]
        margin = self.bias
        if found:
            buckets, counts = np.unique(np.concatenate(found), return_counts=True)
            margin += float(self.weights[buckets] @ rates(counts, len(text or "")))
        return float(1 / (1 + np.exp(-np.clip(margin, -30, 30))))


def _fit_logistic(rows: np.ndarray, cols: np.ndarray, values: np.ndarray, labels: np.ndarray, features: int,
                  l2: float = 1e-3, steps: int = 150) -> tuple[np.ndarray, float]:
    """Logistic regression over a sparse matrix in coordinate form, by Adam steps over all rows."""
    weights = np.zeros(features + 1)  # the last is the bias
    first, second = np.zeros_like(weights), np.zeros_like(weights)
    for step in range(1, steps + 1):
        margin = np.bincount(rows, values * weights[cols], len(labels)) + weights[-1]
        error = 1 / (1 + np.exp(-np.clip(margin, -30, 30))) - labels
        gradient = np.append(np.bincount(cols, values * error[rows], features), error.sum()) / len(labels)
        gradient[:-1] += l2 * weights[:-1]
        first = 0.9 * first + 0.1 * gradient
        second = 0.99 * second + 0.01 * gradient ** 2
        weights -= 0.1 * (first / (1 - 0.9 ** step)) / (np.sqrt(second / (1 - 0.99 ** step)) + 1e-8)
    return weights[:-1], float(weights[-1])


def ngram_totals(rows: DataFrame) -> DataFrame:
    """Totals over all rows of ``text, label``, as ``slice`` and ``totals``: a row for each ``SLICE`` values.

    The values are the summed rates of each bucket for label 0 and for label 1, the
    summed squares of each bucket, and the number of texts with each label.
    """
    buckets = 1 << BUCKET_BITS

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = np.zeros(3 * buckets + 2)
        sums, squares, texts = np.split(totals, [2 * buckets, 3 * buckets])  # views
        sums = sums.reshape(2, -1)
        for text, label in arrow_rows(batches):
            found, counts = np.unique(np.concatenate([NO_BUCKETS, *ngram_buckets(text)]), return_counts=True)
            values = rates(counts, len(text or ""))
            sums[label, found] += values
            squares[found] += values ** 2
            texts[label] += 1
        part = TaskContext.get().partitionId()
        slices = enumerate(np.split(totals, range(SLICE, len(totals), SLICE)))
        yield from arrow_batches(((i, part, values.tobytes()) for i, values in slices),
                                 pa.schema([("slice", pa.int32()), ("part", pa.int32()), ("totals", pa.binary())]))

    def add(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        added = ((i, sum(np.frombuffer(values) for _, _, values in parts).tobytes())
                 for i, parts in groupby(arrow_rows(batches), key=lambda row: row[0]))
        yield from arrow_batches(added, pa.schema([("slice", pa.int32()), ("totals", pa.binary())]))

    # in the order of the parts, so that rounding does not depend on which comes first
    return rows.repartition(COUNT_PARTITIONS).mapInArrow(count, "slice int, part int, totals binary") \
        .repartition(3 * buckets // SLICE + 1, "slice").sortWithinPartitions("slice", "part") \
        .mapInArrow(add, "slice int, totals binary")


def train_toxicity(labelled: DataFrame, *, text_col: str = "text", label_col: str = "toxic",
                   features: int = 1024, min_gap: float = 4.0) -> ToxicityModel:
    """Train on labelled texts; ``labelled`` is read twice and its size bounds the driver's memory.

    The caller passes a sample of bounded size (see :func:`labelled_sample`).
    Null labels are left out.  With one label only, every text gets that label's
    share as its score.  At most ``features`` n-grams get a weight: those whose
    mean rates differ most between the labels, by ``min_gap`` standard errors at least.
    """
    rows = labelled.select(F.col(text_col).alias("text"), F.col(label_col).cast("int").alias("label")) \
        .where("label is not null")

    totals = np.concatenate([np.frombuffer(r.totals) for r in sorted(ngram_totals(rows).collect(), key=lambda r: r.slice)])
    sums, squares, texts = np.split(totals, [2 << BUCKET_BITS, 3 << BUCKET_BITS])
    sums = sums.reshape(2, -1)
    if not texts.all():
        share = (texts[1] + 0.5) / (texts.sum() + 1)
        return ToxicityModel(np.zeros(1 << BUCKET_BITS, np.float32), float(np.log(share / (1 - share))))
    total = texts.sum()
    means = (sums + 0.5) / (texts[:, None] + 1)
    ratio = np.log(means[1] / means[0])
    # how many standard errors the labels' mean rates lie apart
    variance = squares / total - (sums.sum(0) / total) ** 2 + 1 / total
    gap = np.abs(means[1] - means[0]) / np.sqrt(variance * (1 / texts).sum())
    chosen = np.argsort(-gap, kind="stable")[:features]
    chosen = np.sort(chosen[gap[chosen] >= min_gap])
    place = np.full(1 << BUCKET_BITS, -1, np.int32)
    place[chosen] = np.arange(len(chosen))

    def look_up(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def found() -> Iterator[tuple]:
            for text, label in arrow_rows(batches):
                hits = [p[p >= 0] for p in (place[b] for b in ngram_buckets(text))] or [np.zeros(0, np.int32)]
                features, counts = np.unique(np.concatenate(hits), return_counts=True)
                yield label, features.tobytes(), rates(counts, len(text or "")).tobytes()

        yield from arrow_batches(found(), pa.schema([("label", pa.int32()), ("found", pa.binary()),
                                                     ("rates", pa.binary())]))

    docs = rows.mapInArrow(look_up, "label int, found binary, rates binary").collect()
    hits = [np.frombuffer(d.found, np.int32) for d in docs]
    cols = np.concatenate(hits)
    values = np.concatenate([np.frombuffer(d.rates) for d in docs])
    at = np.repeat(np.arange(len(docs)), [len(h) for h in hits])
    scale = ratio[chosen]
    weights, bias = _fit_logistic(at, cols, scale[cols] * values, np.array([d.label for d in docs], float), len(chosen))
    table = np.zeros(1 << BUCKET_BITS, np.float32)
    table[chosen] = weights * scale
    return ToxicityModel(table, bias)


def score_toxicity(docs: DataFrame, model: ToxicityModel, *, id_col: str = "doc_id", text_col: str = "text",
                   keep: tuple[str, ...] = ()) -> DataFrame:
    """Score every whole text: the id, the ``keep`` columns, and ``score`` from 0 to 1.

    Null and empty texts get the score of a text without known n-grams.  The
    scores of equal texts are equal.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)  # one float per bucket: 1 MB

    @F.pandas_udf("double")
    def score(texts):
        return texts.map(shared.value.score)

    return docs.select(F.col(id_col), *keep, score(F.coalesce(F.col(text_col), F.lit(""))).alias("score"))


def held_out(id_col: str, fold: int) -> F.Column:
    """Whether a row lies in one fifth of the ids, chosen by the CRC-32 of the id as text."""
    return F.crc32(F.col(id_col).cast("string").cast("binary")) % 5 == fold


def labelled_sample(docs: DataFrame, labels: DataFrame, max_rows: int = 10_000) -> DataFrame:
    """Texts with their labels: at most ``max_rows`` labelled rows, drawn by a hash of the id.

    The sample is stored, so that each pass over it reads only its own rows.
    """
    drawn = labels.where("toxic is not null").select("doc_id", "toxic") \
        .orderBy(F.xxhash64("doc_id"), "doc_id", "toxic").limit(max_rows)
    path = scratch_dir(docs.sparkSession, "toxicity-sample")
    # the drawn ids have at most max_rows rows of two numbers
    docs.select("doc_id", "text").join(F.broadcast(drawn), "doc_id").write.parquet(path)
    return docs.sparkSession.read.parquet(path)


def trained_on_labels(spark: SparkSession, docs: DataFrame, tables_dir: str) -> ToxicityModel:
    """A model trained on the labels table, without the fifth of the ids held out for tests."""
    labels = read_table(spark, tables_dir, "labels").where(~held_out("doc_id", 0))
    return train_toxicity(labelled_sample(docs, labels))


def document_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity of every document; a fifth of the labelled documents takes no part in the training."""
    docs = read_table(spark, tables_dir, "documents")
    scores = score_toxicity(docs, trained_on_labels(spark, docs, tables_dir))
    return scores.select("doc_id", held_out("doc_id", 0).alias("held_out"), "score",
                         (F.col("score") >= 0.5).cast("int").alias("predicted"))
