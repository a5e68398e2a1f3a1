"""Find benchmark passages in a training corpus by winnowing.

A match is a window of ``SPAN`` consecutive words that a document shares with a
benchmark item.  Of every ``SPAN`` words, the smallest hash of the ``GRAM``-word
sequences inside is kept as a fingerprint.  Equal windows keep equal fingerprints,
so documents and items with a shared window meet at one.  A document's fingerprint
that some item has too is extended to the windows around it, and those are looked up
among the items' windows word for word.  Items shorter than a window match as a
whole; their fingerprint is a hash of all their words.

Only built-in functions are used.  Documents send about a third as many rows to
the first join as they have words, and none if the fingerprints are small enough for
Spark to broadcast them.  The second moves each text once.  Both lookups meet each distinct value of the benchmark
once, so text that repeats itself in documents or items costs no more than other text.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from loomstat.llm.columns import ascii_lower, window_hashes
from loomstat.session import scratch_dir
from loomstat.sources.tables import read_table

SPAN = 10
GRAM = 5
#: ASCII characters other than letters and digits separate words; all others belong to words.
SEPARATORS = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"


def words_of(text: Column) -> Column:
    """The words of a text with A to Z in lower case; none for null."""
    return F.array_remove(F.split(ascii_lower(F.coalesce(text, F.lit(""))), SEPARATORS), "")


def _fingerprints(rows: DataFrame, keep: str, short_lengths: list[int]) -> DataFrame:
    """Fingerprints of the ``words`` column: ``keep``, ``n`` (words hashed), ``h`` and ``at``, the first word's place."""
    choices = SPAN - GRAM + 1
    grams = rows.select(keep, "words", window_hashes(F.col("words"), GRAM).alias("grams"))
    count = F.greatest(F.size("grams") - choices + 1, F.lit(0))
    runs = F.arrays_zip(*(F.slice("grams", F.lit(k + 1), count).alias(f"g{k}") for k in range(choices)))
    grams = grams.withColumn("least", F.transform(runs, lambda run: F.least(*(run[f"g{k}"] for k in range(choices)))))

    def choice(h: Column, i: Column) -> Column:
        # a new place is chosen when the smallest hash changes or its leftmost place has left the window
        new = (i == 0) | (h != F.get("least", i - 1)) | (h == F.get("grams", i - 1))
        return F.when(new, F.struct(F.lit(GRAM).alias("n"), h.alias("h"), (
            i + F.array_position(F.slice("grams", i + 1, choices), h).cast("int") - 1).alias("at")))

    chosen = F.filter(F.transform("least", choice), lambda c: c.isNotNull())
    return grams.select(keep, F.inline(F.concat(chosen, *(_whole(F.col("words"), n) for n in short_lengths))))


def _whole(words: Column, n: int) -> Column:
    """Fingerprints for items of ``n`` words: every window of that length, apart from the others by a negative ``n``."""
    return F.transform(window_hashes(words, n), lambda h, i: F.struct(
        F.lit(-n).alias("n"), h.alias("h"), i.alias("at")))


def _item_windows(items: DataFrame) -> DataFrame:
    """Every distinct ``window`` of the items, its words joined by spaces, with the ``items`` it occurs in."""
    n = F.least(F.size("words"), F.lit(SPAN))
    windows = F.transform(F.sequence(F.lit(1), F.size("words") - n + 1), lambda i: _joined(F.col("words"), i, n))
    return items.select("item_id", F.explode(F.array_distinct(windows)).alias("window")) \
        .groupBy("window").agg(F.sort_array(F.collect_set("item_id")).alias("items"))


def _joined(words: Column, first: Column, n: Column) -> Column:
    return F.array_join(F.slice(words, first, n), " ")


def _split(rows: DataFrame, *keep: str) -> DataFrame:
    return rows.select("row", *keep, words_of(F.col("text")).alias("words"))


def _near_windows(texts: DataFrame, near: DataFrame) -> DataFrame:
    """``row, from, to, window``: the words of every window listed in ``near`` that lies inside its text.

    Texts travel to this join as they are and are split after it, since their words take
    several times the room.  It is a merge join at any size, because both sides grow with the documents.
    """
    inside = F.filter("near", lambda w: w["from"] + w["n"] <= F.size("words"))
    return _split(texts.join(near.hint("merge"), "row"), "near").select("row", F.inline(F.transform(inside, lambda w: F.struct(
        w["from"].alias("from"), (w["from"] + w["n"]).alias("to"),
        _joined(F.col("words"), w["from"] + 1, w["n"]).alias("window")))))


def _covered(spans: Column) -> Column:
    """How many words lie in at least one of the spans."""
    start = F.struct(F.lit(0).alias("end"), F.lit(0).alias("total"))
    return F.aggregate(F.sort_array(spans), start, lambda state, span: F.struct(
        F.greatest(state["end"], span["to"]).alias("end"),
        (state["total"] + F.greatest(span["to"] - F.greatest(state["end"], span["from"]), F.lit(0))).alias("total"),
    ), lambda state: state["total"])


def find_contamination(docs: DataFrame, benchmark: DataFrame, *, id_col: str = "doc_id", text_col: str = "text",
                       item_col: str = "item_id", item_text_col: str = "text",
                       keep: tuple[str, ...] = ()) -> DataFrame:
    """One row per document: the id, the ``keep`` columns, ``n_words``, ``n_hit`` and ``items``.

    ``n_hit`` counts the words inside shared windows, ``items`` lists the ids of the
    items with an occurring window.  Null and empty texts have no words and match
    nothing; neither do such items.  Items with equal texts are all listed; items
    without an id count for ``n_hit`` only.  With an empty benchmark nothing is
    contaminated.  Rows with equal or null ids are each judged by their own text.
    Columns to keep may have any names but those of the result; a struct holds such.
    """
    spark = docs.sparkSession

    def stored(df: DataFrame, name: str) -> DataFrame:  # so that the planner knows its size when it chooses a join
        path = scratch_dir(spark, name)
        df.write.parquet(path)
        return spark.read.parquet(path)

    items = benchmark.select(F.col(item_col).alias("item_id"), words_of(F.col(item_text_col)).alias("words")) \
        .where(F.size("words") > 0)
    short = sorted(r.n for r in items.select(F.size("words").alias("n")).where(F.col("n") < SPAN).distinct().collect())
    marks = _fingerprints(items.where(F.size("words") >= SPAN), "item_id", [])
    for n in short:
        marks = marks.union(_fingerprints(items.where(F.size("words") == n), "item_id", [n]))
    marks = stored(marks.select("n", "h").distinct(), "benchmark-fingerprints")

    # a row is known by its id and a hash of its text
    row = F.struct(F.col(id_col).alias("id"), F.xxhash64(text_col).alias("text"))
    texts = docs.select(row.alias("row"), F.col(text_col).alias("text"))
    met = _fingerprints(_split(texts), "row", short).join(marks, ["n", "h"], "left_semi")
    reach = F.when(F.col("n") > 0, F.sequence(F.col("at") - (SPAN - GRAM), "at")).otherwise(F.array("at"))
    length = F.when(F.col("n") > 0, SPAN).otherwise(-F.col("n"))
    near = stored(met.select("row", length.alias("n"), F.explode(reach).alias("from")).where("from >= 0").distinct(),
                  "benchmark-hits").groupBy("row").agg(F.collect_list(F.struct("from", "n")).alias("near"))
    windows = _near_windows(texts, near)
    found = windows.join(_item_windows(items), "window") \
        .groupBy("row", "items").agg(F.collect_set(F.struct("from", "to")).alias("spans")) \
        .groupBy("row").agg(_covered(F.flatten(F.collect_list("spans"))).alias("n_hit"),
                            F.array_distinct(F.flatten(F.collect_list("items"))).alias("items"))
    kept = docs.select(F.struct(id_col, *keep).alias("kept"), row.alias("row"),
                       F.size(words_of(F.col(text_col))).cast("long").alias("n_words"))
    return kept.join(stored(found, "benchmark-passages"), "row", "left").select(
        "kept.*", "n_words", F.coalesce("n_hit", F.lit(0)).cast("long").alias("n_hit"),
        F.coalesce("items", F.array()).alias("items"))


def benchmark_overlap(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Benchmark passages in every document, with a digest of the items found."""
    found = find_contamination(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "benchmark"))
    ids = F.array_join(F.sort_array(F.transform("items", lambda i: i.cast("string"))), ",")
    return found.select("doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
                        F.sha2(ids, 256).alias("items_sha256"), (F.col("n_hit") > 0).alias("contaminated"))
