"""Join texts whose sets of word shingles are similar, exactly.

Texts with equal sets are one class, compared once.  To find which classes can be
similar at all, every set sends its smallest shingle hashes, about a quarter of them:

1. At 80 %, a set may miss a fifth of its shingles in a partner.  A set with more
   shingles than that in no other text has no partner and is done.  These are most.
2. The others send more of their hashes, about 60 %, and are sifted again among
   themselves.  Texts that merely share a passage with many others end here.
3. What is left looks at its rarest shingles, as many as it may miss and one more: a
   partner must share one of them.  Sets that are connected by such shingles form a
   cluster.  Passages that many texts share are not rare, so they connect nothing
   unless they make up most of the text.
4. Each cluster's full sets are gathered in a signature tree, which finds all links.
   Large clusters are first cut by size, since similar sets have similar sizes, and then
   into blocks, of which every two meet in a task of their own.

Nothing in this is left to chance: no link is lost.  Joins of tables that grow with the
input are always merge joins, so a small trial run plans like a large one.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from loomstat.llm.components import connected_components
from loomstat.llm.id_filter import id_filter, wanted_rows
from loomstat.llm.rows import arrow_batches, arrow_rows
from loomstat.llm.shingles import shingle_set
from loomstat.llm.signature_tree import SignatureTree
from loomstat.session import scratch_dir
from loomstat.sources.tables import read_table

#: Shingles, and some for each text, that one block of a large cluster holds.
BLOCK_WEIGHT = 3_000_000
TEXT_WEIGHT = 300
#: Share of all hashes that the first and the second sifting see, besides the share that a set may miss.
FIRST_LOOK, SECOND_LOOK = 0.05, 0.4


def may_miss(size: int, percent: int) -> int:
    """How many elements of a set of this size can be missing in a set that is similar enough."""
    return size - -(-size * percent // 100)


def _bound(percent: int, look: float) -> int:
    """Shingles with 48-bit hashes under this are seen."""
    return min(int((1 - percent / 100 + look) * 2 ** 48), 2 ** 48 - 1)


def _sketches(texts: DataFrame, shingle_words: int, percent: int, look: float, wanted: np.ndarray | None = None) -> DataFrame:
    """``id, n_shingles, same`` (a digest of the set), ``low`` (the smallest shingles) and ``below``.

    ``low`` holds all ``below`` shingles under a fixed bound, the same for every text, so
    that those of a partner are there too; sets with few of them add their next ones.
    They are cut to 48 bits: two that fall together count as shared, which is safe.
    With ``wanted``, an id filter, most other rows are left out.
    """
    bound = np.uint64(_bound(percent, look) << 16)
    schema = pa.schema([("id", pa.int64()), ("n_shingles", pa.int64()), ("same", pa.binary()), ("low", pa.list_(pa.int64())),
                        ("below", pa.int64())])

    def sketch(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def sketched() -> Iterator[tuple]:
            for doc_id, text in arrow_rows(batches if wanted is None else wanted_rows(batches, wanted)):
                shingles = shingle_set(text, shingle_words)
                below = int(np.searchsorted(shingles, bound))
                low = shingles[:max(below, may_miss(len(shingles), percent) + 1)]
                same = hashlib.blake2b(shingles.tobytes(), digest_size=16).digest() if len(shingles) else None
                yield doc_id, len(shingles), same, (low >> np.uint64(16)).view(np.int64), below

        yield from arrow_batches(sketched(), schema, max_rows=1024)

    return texts.mapInArrow(sketch, "id long, n_shingles long, same binary, low array<long>, below long")


def _shared(sketches: DataFrame) -> DataFrame:
    """``id, shingle`` of all low shingles that several sets have, with their number ``n`` and the smallest id, ``hub``."""
    alike = Window.partitionBy("shingle")
    return sketches.select("id", F.explode("low").alias("shingle")).select(
        "id", "shingle", F.count("*").over(alike).alias("n"), F.min("id").over(alike).alias("hub")).where("n > 1")


def _spare(percent: int, inside: Column) -> Column:
    """How many shingles a set may still miss in a partner when only ``inside`` of those below the bound are shared."""
    return (F.col("n_shingles") - F.ceil(F.col("n_shingles") * percent / 100) - (F.col("below") - inside)).cast("int")


def _sifted(sketches: DataFrame, percent: int, look: float) -> DataFrame:
    """``id`` of the sets that may have a partner, as far as their sketches tell."""
    inside = _shared(sketches).groupBy("id").agg(F.count_if(F.col("shingle") < _bound(percent, look)).alias("inside"))
    return inside.join(sketches.select("id", "n_shingles", "below").hint("merge"), "id") \
        .where(_spare(percent, F.col("inside")) >= 0).select("id")


def _clusters(sketches: DataFrame, percent: int, look: float) -> DataFrame:
    """``id, cluster, n_shingles`` of all sets that may have a partner."""
    spark = sketches.sparkSession
    found = _shared(sketches).groupBy("id").agg(F.sort_array(F.collect_list(F.struct("n", "shingle", "hub"))).alias("shared")) \
        .join(sketches.select("id", "n_shingles", "below").hint("merge"), "id")
    # shingles below the bound that no other text has are missing in every partner
    bound = F.lit(_bound(percent, look))
    inside = F.filter("shared", lambda s: s["shingle"] < bound)
    outside = F.filter("shared", lambda s: s["shingle"] >= bound)
    spare = _spare(percent, F.size(inside))
    near = found.where(spare >= 0).select("id", "n_shingles", F.slice(F.concat(inside, outside), F.lit(1), spare + 1).alias("rare"))
    edges = near.select("id", "n_shingles", F.explode(F.array_distinct(F.transform("rare", lambda s: s["hub"]))).alias("hub"))
    path = scratch_dir(spark, "cluster-edges")
    edges.write.parquet(path)
    edges = spark.read.parquet(path)
    groups = connected_components(edges.select(F.col("id").alias("a"), F.col("hub").alias("b")))
    near = edges.select("id", "n_shingles").distinct()
    return groups.withColumnRenamed("component", "cluster").join(near, "id")


def _cells(clusters: DataFrame, percent: int) -> DataFrame:
    """``cluster, step, one, two, id``: where each set is compared; any two that may be similar meet in one place."""
    weight = F.sum(F.col("n_shingles") + TEXT_WEIGHT)
    large = clusters.groupBy("cluster").agg((weight > BLOCK_WEIGHT).alias("large"), F.count("*").alias("n")).where("n > 1")
    # two sets that are similar enough lie in the same step or in neighbouring ones
    step = F.floor(F.log(F.col("n_shingles")) / F.log(F.lit(100 / percent * 1.0001))).cast("int") if percent < 100 \
        else F.col("n_shingles").cast("int")
    placed = clusters.join(large, "cluster").select(
        "cluster", "id", "n_shingles", F.explode(F.when(F.col("large"), F.array(step, step + 1)).otherwise(F.array(F.lit(-1)))).alias("step"))
    blocks = placed.groupBy("cluster", "step").agg(F.ceil(weight / BLOCK_WEIGHT).cast("int").alias("blocks"))
    own = F.pmod(F.xxhash64("id"), F.col("blocks")).cast("int")
    # every two blocks meet; a single one is alone
    pairs = F.when(F.col("blocks") == 1, F.array(F.struct(F.lit(0).alias("one"), F.lit(0).alias("two")))).otherwise(
        F.transform(F.filter(F.sequence(F.lit(0), F.col("blocks") - 1), lambda k: k != F.col("own")),
                    lambda k: F.struct(F.least(k, "own").alias("one"), F.greatest(k, "own").alias("two"))))
    return placed.join(blocks, ["cluster", "step"]).withColumn("own", own).select("cluster", "step", F.inline(pairs), "id")


def _links(clusters: DataFrame, texts: DataFrame, shingle_words: int, percent: int) -> DataFrame:
    """Links ``a, b`` that connect all similar sets of each cluster."""
    spark = texts.sparkSession
    path = scratch_dir(spark, "cluster-cells")
    _cells(clusters, percent).write.parquet(path)
    cells = spark.read.parquet(path)
    wanted = id_filter(cells.select("id"))
    schema = pa.schema([("id", pa.int64()), ("shingles", pa.binary())])

    def shingle(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = arrow_rows(wanted_rows(batches, wanted))
        yield from arrow_batches(((i, shingle_set(text, shingle_words).tobytes()) for i, text in rows), schema)

    def compare(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def found() -> Iterator[tuple]:
            for _, rows in groupby(arrow_rows(batches), key=lambda row: row[:4]):
                ids, sets = zip(*((row[4], np.frombuffer(row[5], np.uint64)) for row in rows))
                if len(ids) > 1:
                    yield from ((ids[a], ids[b]) for a, b in SignatureTree(list(sets)).links(percent))

        yield from arrow_batches(found(), pa.schema([("a", pa.int64()), ("b", pa.int64())]))

    sets = texts.where("id is not null").mapInArrow(shingle, "id long, shingles binary")
    cell = ["cluster", "step", "one", "two"]
    return cells.hint("merge").join(sets, "id").select(*cell, "id", "shingles").repartition(*cell).sortWithinPartitions(*cell, "id") \
        .mapInArrow(compare, "a long, b long")


def join_similar(docs: DataFrame, *, id_col: str = "doc_id", text_col: str = "text", shingle_words: int = 5,
                 percent: int = 80) -> DataFrame:
    """One row per document: the id, ``n_shingles`` and ``component_id``, the smallest id that links reach.

    Shingles are sequences of ``shingle_words`` words, A to Z in lower case; a shorter
    text has one, its whole sequence.  Two documents are linked where 100 times the
    shared shingles are ``percent`` times all of theirs or more.  A null text, or one
    without words, is linked with nothing.  Ids are expected to be unique and not null.
    """
    spark = docs.sparkSession

    def stored(df: DataFrame, name: str) -> DataFrame:
        path = scratch_dir(spark, name)
        df.write.parquet(path)
        return spark.read.parquet(path)

    texts = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    sketches = stored(_sketches(texts, shingle_words, percent, FIRST_LOOK), "low-shingles")
    firsts = stored(sketches.where("same is not null").groupBy("same").agg(F.min("id").alias("first_id")), "classes")
    classes = sketches.join(firsts.select(F.col("first_id").alias("id")).hint("merge"), "id", "left_semi")
    left = stored(_sifted(classes, percent, FIRST_LOOK), "sifted")
    more = _sketches(texts.where("id is not null"), shingle_words, percent, SECOND_LOOK, id_filter(left))
    more = stored(more.drop("same").join(left.hint("merge"), "id", "left_semi"), "more-shingles")
    links = stored(_links(stored(_clusters(more, percent, SECOND_LOOK), "clusters"), texts, shingle_words, percent), "links")
    groups = connected_components(links).select(F.col("id").alias("first_id"), "component")
    return sketches.select("id", "n_shingles", "same").join(firsts, "same", "left").join(groups, "first_id", "left").select(
        F.col("id").alias(id_col), "n_shingles", F.coalesce("component", "first_id", "id").alias("component_id"))


def similar_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Classes of similar documents of the documents table, by five-word shingles at 80 %."""
    return join_similar(read_table(spark, tables_dir, "documents"))
