"""Word statistics: counts, top-k reports and approximate summaries.

All counts are one ``explode`` followed by a hash aggregate, which Spark
computes partially on each partition before the shuffle, so a very frequent
word costs one row per partition in the exchange, not one row per occurrence.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from loomstat.functions.text import normalized_tokens, raw_tokens


def tokens(lines: DataFrame, col: str = "value", by: list[str] | tuple = (), normalize: bool = True) -> DataFrame:
    """One row per word of ``col``: the ``by`` columns and ``word``."""
    split = normalized_tokens(col) if normalize else raw_tokens(col)
    return lines.select(*by, F.explode(split).alias("word"))


def word_counts(lines: DataFrame, col: str = "value", by: list[str] | tuple = (), normalize: bool = True) -> DataFrame:
    """``by`` columns, ``word`` and ``n``, its number of occurrences."""
    return tokens(lines, col, by, normalize).groupBy(*by, "word").agg(F.count(F.lit(1)).alias("n"))


def top_words(counts: DataFrame, k: int = 100) -> DataFrame:
    """The k most frequent words, ties by word: ``rank, word, n, line`` with line 'word: n'.

    The sort and limit plan as one ``TakeOrderedAndProject``; only k rows
    reach the final ranking step.
    """
    top = counts.orderBy(F.desc("n"), F.asc("word")).limit(k)
    ranked = top.withColumn("rank", F.row_number().over(Window.orderBy(F.desc("n"), F.asc("word"))).cast("int"))
    return ranked.select("rank", "word", "n", F.concat(F.col("word"), F.lit(": "), F.col("n").cast("string")).alias("line"))


def top_words_by(counts: DataFrame, by: list[str], k: int = 10) -> DataFrame:
    """The k most frequent words of each ``by`` group: ``by, rank, word, n``.

    The rank filter is pushed below the window as a per-partition group limit,
    so each task keeps at most k rows per group before the final sort.
    """
    w = Window.partitionBy(*by).orderBy(F.desc("n"), F.asc("word"))
    ranked = counts.withColumn("rank", F.row_number().over(w))
    return ranked.where(F.col("rank") <= k).select(*by, F.col("rank").cast("int").alias("rank"), "word", "n")


def distinctive_words(counts: DataFrame, by: str, k: int = 10) -> DataFrame:
    """The k words that set each group apart: ``by, rank, word, n, n_files, score``.

    ``counts`` holds ``by, word, n``.  The score is ``n * ln(groups / groups with the
    word)``, rounded to 6 decimals; words of every group score 0 and are left out.
    """
    spread = counts.groupBy("word").agg(F.count(F.lit(1)).alias("n_files"))
    total = counts.agg(F.count_distinct(by).alias("_groups"))
    score = F.round(F.col("n") * F.log(F.col("_groups") / F.col("n_files")), 6)
    scored = counts.join(spread, "word").crossJoin(total).where("n_files < _groups").withColumn("score", score)
    w = Window.partitionBy(by).orderBy(F.desc("score"), F.asc("word"))
    ranked = scored.withColumn("rank", F.row_number().over(w).cast("int"))
    return ranked.where(F.col("rank") <= k).select(by, "rank", "word", "n", "n_files", "score")


def vocabulary_sketches(lines: DataFrame, by: list[str], col: str = "value", log_size: int = 14) -> DataFrame:
    """``by`` and ``words``: a mergeable summary of each group's distinct normalised words.

    Groups without words have a summary of none.  With the default size, estimates
    are off by about 0.8 % (standard error), whatever the number of words.
    """
    words = lines.select(*by, F.explode_outer(normalized_tokens(col)).alias("word"))
    return words.groupBy(*by).agg(F.hll_sketch_agg("word", log_size).alias("words"))


def folder_vocabularies(sketches: DataFrame, path: str = "file_path") -> DataFrame:
    """``folder, n_files, distinct_words`` for every folder at any depth, from one summary per file.

    A file lies in each part of its path before a ``/``, and in ``''``, the whole corpus.
    """
    parts = F.split(path, "/")
    folders = F.transform(F.sequence(F.lit(0), F.size(parts) - 1), lambda k: F.array_join(F.slice(parts, F.lit(1), k), "/"))
    return sketches.select(F.explode(F.array_distinct(folders)).alias("folder"), "words").groupBy("folder").agg(
        F.count(F.lit(1)).alias("n_files"), F.hll_sketch_estimate(F.hll_union_agg("words")).cast("double").alias("distinct_words"))


def vocabulary_size(words: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Estimated number of distinct words (HyperLogLog++), ``distinct_words``."""
    return words.agg(F.approx_count_distinct("word", rsd).cast("double").alias("distinct_words"))
