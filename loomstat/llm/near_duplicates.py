"""Group near-duplicate texts by MinHash with odd sketches.

Two texts are linked when their sets of word shingles have a Jaccard similarity of
``similarity`` or more; a group is what links connect.

1. Every text gets MinHash samples.  Bands of samples become bucket keys, and all
   samples are folded into a parity bitmap, the odd sketch.  Texts with equal
   shingle sets are represented by the one with the smallest id.
2. In every bucket, texts are compared with the bucket's smallest id.  The number
   of differing bits of two sketches estimates high similarities closely, so it
   discards pairs that merely share a bucket and picks each text's best partner.
   That link is confirmed on the full shingle sets.
3. In buckets that the confirmed links leave in several groups, every text outside
   the largest group is compared with all texts of other groups, by sketch and then
   on the full sets, so that no link is missed.  The comparisons run block against
   block inside tasks, and only links leave them, one for each two groups they join.

Joins of tables that grow with the input are always merge joins, so a small trial run
plans like a large one.

At the default settings a pair at the threshold shares no band about once in a
million times; more similar pairs are missed far more rarely.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from loomstat.llm.components import connected_components
from loomstat.llm.id_filter import id_filter, wanted_rows
from loomstat.llm.rows import arrow_batches, arrow_rows
from loomstat.llm.shingles import mix, shingle_set
from loomstat.session import scratch_dir
from loomstat.sources.tables import read_table

BANDS, BAND_ROWS = 45, 6
SKETCH_BITS = 512
#: Estimates fall short of the truth by less than this: five standard errors.
SKETCH_MARGIN = 0.15
#: Shingles, and a thousand for each text, that a task holds to compare other texts of the bucket with.
BLOCK_WEIGHT = 4_000_000

_rng = np.random.default_rng(7)
_MULTIPLIERS = _rng.integers(1, 1 << 32, BANDS * BAND_ROWS, np.uint32) | np.uint32(1)
_SAMPLE_SALT = _rng.integers(1, 1 << 63, BANDS * BAND_ROWS, np.uint64)


def minhash_samples(shingles: np.ndarray) -> np.ndarray:
    """The smallest value of each hash function over a set of 64-bit shingle hashes that is not empty."""
    values = (shingles >> np.uint64(32)).astype(np.uint32)
    least = np.full(len(_MULTIPLIERS), 0xFFFFFFFF, np.uint32)
    for start in range(0, len(values), 1024):
        np.minimum(least, (_MULTIPLIERS[:, None] * values[None, start:start + 1024]).min(1), out=least)
    return least


def signature(shingles: np.ndarray) -> tuple[bytes, bytes]:
    """Bucket keys of all bands and the odd sketch, each as 64-bit numbers."""
    marks = mix(minhash_samples(shingles).astype(np.uint64) + _SAMPLE_SALT)
    bands = mix(marks.reshape(BANDS, BAND_ROWS).sum(1, dtype=np.uint64))
    odd = np.bincount((marks % np.uint64(SKETCH_BITS)).astype(np.int64), minlength=SKETCH_BITS) & 1
    return bands.tobytes(), np.packbits(odd.astype(np.uint8)).tobytes()


_SIGNATURES = pa.schema([("id", pa.int64()), ("n_shingles", pa.int64()), ("same", pa.binary()),
                         ("bands", pa.list_(pa.int64())), ("sketch", pa.list_(pa.int64()))])


def _signatures(docs: DataFrame, shingle_words: int) -> DataFrame:
    def sign(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def signed() -> Iterator[tuple]:
            for doc_id, text in arrow_rows(batches):
                shingles = shingle_set(text, shingle_words)
                if len(shingles):
                    bands, sketch = (np.frombuffer(part, np.int64) for part in signature(shingles))
                    yield doc_id, len(shingles), hashlib.blake2b(shingles.tobytes(), digest_size=16).digest(), bands, sketch
                else:
                    yield doc_id, 0, None, None, None

        yield from arrow_batches(signed(), _SIGNATURES)

    return docs.mapInArrow(sign, "id long, n_shingles long, same binary, bands array<long>, sketch array<long>")


def _estimate(a: Column, b: Column) -> Column:
    """Jaccard similarity from the differing bits of two odd sketches."""
    differing = F.aggregate(F.zip_with(a, b, lambda x, y: F.bit_count(x.bitwiseXOR(y))), F.lit(0), lambda n, x: n + x)
    rest = F.greatest(1 - 2 * differing / SKETCH_BITS, F.lit(1e-9))
    return 1 + F.log(rest) * SKETCH_BITS / (4 * BANDS * BAND_ROWS)


def _likely(pairs: DataFrame, signed: DataFrame, similarity: float) -> DataFrame:
    """Pairs ``a, b`` whose sizes and sketches allow the similarity, with its estimate."""
    about = signed.select("id", "n_shingles", "sketch")
    one, two = (about.select(F.col("id").alias(x), F.struct("n_shingles", "sketch").alias(f"about_{x}")) for x in "ab")
    sizes = F.col("about_a.n_shingles"), F.col("about_b.n_shingles")
    return pairs.join(one, "a").join(two, "b") \
        .where(F.least(*sizes) >= similarity * F.greatest(*sizes)) \
        .select("a", "b", _estimate(F.col("about_a.sketch"), F.col("about_b.sketch")).alias("estimate")) \
        .where(F.col("estimate") >= similarity - SKETCH_MARGIN)


def _shingle_sets(docs: DataFrame, ids: DataFrame, shingle_words: int) -> DataFrame:
    """``id`` and the ``shingles`` of the texts with one of the ids, stored."""
    path, wanted = scratch_dir(docs.sparkSession, "shingle-sets"), id_filter(ids)

    def shingle(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = arrow_rows(wanted_rows(batches, wanted))
        sets = ((doc_id, shingle_set(text, shingle_words).tobytes()) for doc_id, text in rows)
        yield from arrow_batches(sets, pa.schema([("id", pa.int64()), ("shingles", pa.binary())]))

    docs.where("id is not null").mapInArrow(shingle, "id long, shingles binary") \
        .join(ids.distinct().hint("merge"), "id", "left_semi").write.parquet(path)
    return docs.sparkSession.read.parquet(path).dropDuplicates(["id"])


def _confirmed(pairs: DataFrame, docs: DataFrame, shingle_words: int, percent: int) -> DataFrame:
    """The pairs ``a, b`` whose full shingle sets are similar enough."""
    sets = _shingle_sets(docs, pairs.select(F.col("a").alias("id")).union(pairs.select("b")), shingle_words)

    def compare(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def similar() -> Iterator[tuple]:
            for a, b, first, second in arrow_rows(batches):
                one, two = np.frombuffer(first, np.uint64), np.frombuffer(second, np.uint64)
                both = np.sort(np.concatenate([one, two]), kind="stable")
                shared = int((both[1:] == both[:-1]).sum())
                if 100 * shared >= percent * (len(one) + len(two) - shared):
                    yield a, b

        yield from arrow_batches(similar(), pa.schema([("a", pa.int64()), ("b", pa.int64())]))

    return pairs.select("a", "b").join(sets.select(F.col("id").alias("a"), F.col("shingles").alias("first")), "a") \
        .join(sets.select(F.col("id").alias("b"), F.col("shingles").alias("second")), "b") \
        .select("a", "b", "first", "second").mapInArrow(compare, "a long, b long")


class _Block:
    """Texts of one bucket, held in memory to compare others with."""

    def __init__(self, rows: list[tuple]):
        ids, groups, sketches, sets = zip(*rows)
        sets = [np.frombuffer(part, np.uint64) for part in sets]
        self.ids, self.groups = np.array(ids), np.array(groups)
        self.sketches = np.array(sketches, np.int64).view(np.uint64)  # bit_count takes signed numbers' absolute values
        self.sizes = np.array([len(part) for part in sets])
        self.known, codes = np.unique(np.concatenate(sets), return_inverse=True)
        self.codes = np.split(codes, np.cumsum(self.sizes)[:-1])
        self.present = np.zeros(len(self.known), bool)

    def links(self, doc_id: int, group: int, main: bool, sketch: list[int], shingles: np.ndarray,
              percent: int) -> np.ndarray:
        """Held ids similar to a text of another group, one for each group; they then count as the text's group."""
        size, most = len(shingles), SKETCH_BITS / 2 * -np.expm1(
            -4 * BANDS * BAND_ROWS * (1 - percent / 100 + SKETCH_MARGIN) / SKETCH_BITS)
        fits = 100 * np.minimum(self.sizes, size) >= percent * np.maximum(self.sizes, size)
        # of two texts outside the largest group, the one with the larger id is compared with the other
        near = np.flatnonzero((self.groups != group) & fits & (main | (self.ids < doc_id)))
        near = near[np.bitwise_count(self.sketches[near] ^ np.array(sketch, np.int64).view(np.uint64)).sum(1) <= most]
        if not len(near):
            return near
        at = np.minimum(np.searchsorted(self.known, shingles), len(self.known) - 1)
        at = at[self.known[at] == shingles]
        self.present[at] = True
        starts = np.concatenate([[0], np.cumsum(self.sizes[near])[:-1]])
        shared = np.add.reduceat(self.present[np.concatenate([self.codes[i] for i in near])], starts, dtype=np.int64)
        self.present[at] = False
        near = near[100 * shared >= percent * (self.sizes[near] + size - shared)]
        joined, first = np.unique(self.groups[near], return_index=True)
        self.groups[np.isin(self.groups, joined)] = group
        return self.ids[near[first]]


def _links_across(placed: DataFrame, distinct: DataFrame, texts: DataFrame, shingle_words: int,
                  percent: int) -> DataFrame:
    """Links ``a, b`` between texts that share a ``bucket`` but not yet a ``component``."""
    spark = placed.sparkSession
    # similar texts share many buckets; those with the same members are compared once
    members = [F.count("*"), F.bit_xor(F.xxhash64("id")), F.bit_xor(F.xxhash64("id", F.lit(1)))]
    unlike = placed.groupBy("bucket").agg(*(m.alias(f"m{i}") for i, m in enumerate(members))) \
        .groupBy("m0", "m1", "m2").agg(F.min("bucket").alias("bucket"))
    placed = placed.join(unlike.select("bucket"), "bucket", "left_semi")
    weight = F.sum(F.col("n_shingles") + 1000)
    sizes = placed.groupBy("bucket", "component").agg(weight.alias("weight"), F.count("*").alias("n"))
    largest = F.struct("weight", "component")
    split = sizes.groupBy("bucket").agg(
        F.max(largest).alias("main"), F.sum("weight").alias("weight"), F.count("*").alias("groups")).where("groups > 1")
    blocks = split.select(
        "bucket", F.col("main.component").alias("main"), (F.col("groups") > 2).alias("several"),
        F.ceil((F.col("weight") - F.col("main.weight")) / BLOCK_WEIGHT).cast("int").alias("blocks"),
        F.ceil(F.col("weight") / (8 * BLOCK_WEIGHT)).cast("int").alias("parts"))
    path = scratch_dir(spark, "open-buckets")
    placed.join(blocks, "bucket").withColumn("main", F.col("component") == F.col("main")).write.parquet(path)
    members = spark.read.parquet(path)
    sets = _shingle_sets(texts, members.select("id"), shingle_words)

    def every(count: str) -> Column:
        return F.explode(F.sequence(F.lit(0), F.col(count) - 1))

    def own(count: str) -> Column:
        return F.pmod(F.xxhash64("id"), F.col(count)).cast("int")

    held = members.where("not main").select(
        "bucket", "id", "component", "main", own("blocks").alias("block"), every("parts").alias("part"), F.lit(0).alias("turn"))
    passing = members.where("main or several").select(
        "bucket", "id", "component", "main", every("blocks").alias("block"), own("parts").alias("part"), F.lit(1).alias("turn"))
    cell = ["bucket", "block", "part"]
    rows = held.unionByName(passing).join(distinct.select("id", "sketch").hint("merge"), "id").join(sets.hint("merge"), "id") \
        .repartition(*cell).sortWithinPartitions(*cell, "turn") \
        .select(*cell, "turn", "id", "component", "main", "sketch", "shingles")

    def compare(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def found() -> Iterator[tuple]:
            for _, cell_rows in groupby(arrow_rows(batches), key=lambda row: row[:3]):
                waiting, block = [], None
                for *_, turn, doc_id, group, main, sketch, shingles in cell_rows:
                    if turn == 0:
                        waiting.append((doc_id, group, sketch, shingles))
                    elif waiting:
                        block = block or _Block(waiting)
                        for other in block.links(doc_id, group, main, sketch, np.frombuffer(shingles, np.uint64), percent):
                            yield doc_id, int(other)

        yield from arrow_batches(found(), pa.schema([("a", pa.int64()), ("b", pa.int64())]))

    return rows.mapInArrow(compare, "a long, b long").distinct()


def group_near_duplicates(docs: DataFrame, *, id_col: str = "doc_id", text_col: str = "text", shingle_words: int = 5,
                          percent: int = 80) -> DataFrame:
    """One row per document: the id, ``n_shingles`` and ``component_id``, the smallest id of its group.

    Shingles are sequences of ``shingle_words`` words, A to Z in lower case; a
    shorter text has one, its whole sequence.  Documents are linked at ``percent``
    per cent similarity.  A null text, or one without words, is in a group of its
    own.  Ids are expected to be unique.  Intermediate tables go to the session's
    checkpoint folder.
    """
    spark, similarity = docs.sparkSession, percent / 100

    def stored(df: DataFrame, name: str) -> DataFrame:
        path = scratch_dir(spark, name)
        df.write.parquet(path)
        return spark.read.parquet(path)

    texts = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    signed = stored(_signatures(texts, shingle_words), "signatures")
    classes = stored(signed.where("same is not null").groupBy("same").agg(F.min("id").alias("first_id")), "classes")
    # texts whose set no smaller id has
    distinct = stored(signed.join(classes.select(F.col("first_id").alias("id")).hint("merge"), "id", "left_semi"), "distinct-signatures")
    members = distinct.select("id", F.explode("bands").alias("bucket"))
    buckets = members.groupBy("bucket").agg(F.min("id").alias("hub"), F.count("*").alias("size")).where("size > 1")
    shared = stored(members.join(buckets.hint("merge"), "bucket").select("bucket", "id", "hub"), "shared-buckets")
    stars = shared.where("id != hub").select(F.col("id").alias("a"), F.col("hub").alias("b")).distinct()
    best = _likely(stars, distinct, similarity).groupBy("a").agg(F.max_by("b", F.struct("estimate", "b")).alias("b"))
    links = stored(_confirmed(stored(best, "partners"), texts, shingle_words, percent), "confirmed-links")
    groups = connected_components(links)

    placed = shared.select("bucket", "id").join(distinct.select("id", "n_shingles"), "id").join(groups, "id", "left") \
        .select("bucket", "id", "n_shingles", F.coalesce("component", "id").alias("component"))
    found = stored(_links_across(placed, distinct, texts, shingle_words, percent), "links-across")
    if found.take(1):
        groups = connected_components(links.union(found))
    firsts = signed.select("id", "n_shingles", "same").join(classes, "same", "left")
    return firsts.join(groups.select(F.col("id").alias("first_id"), "component"), "first_id", "left").select(
        F.col("id").alias(id_col), "n_shingles", F.coalesce("component", "first_id", "id").alias("component_id"))


def document_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Near-duplicate groups of the documents table by four-word shingles; one document of each group is kept."""
    groups = group_near_duplicates(read_table(spark, tables_dir, "documents"), shingle_words=4)
    return groups.withColumn("kept", F.col("doc_id") == F.col("component_id"))
