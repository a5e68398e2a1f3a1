"""Pairs of words that stand side by side more often than their single frequencies explain."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from loomstat.functions.text import normalized_tokens


def adjacent_pairs(lines: DataFrame, col: str = "value") -> DataFrame:
    """``first_word, second_word, n``: normalised words that follow each other in one value; pairs never cross rows."""
    words = lines.select(normalized_tokens(col).alias("words")).where(F.size("words") > 1)
    second = F.slice("words", F.lit(2), F.size("words") - 1)
    pairs = F.zip_with(F.slice("words", F.lit(1), F.size("words") - 1), second,
                       lambda a, b: F.struct(a.alias("first_word"), b.alias("second_word")))
    return words.select(F.inline(pairs)).groupBy("first_word", "second_word").agg(F.count(F.lit(1)).alias("n"))


def _cell(observed: Column, row: Column, column: Column, total: Column) -> Column:
    """One cell's share ``O ln(O / E)`` of the log-likelihood ratio, with ``E = row * column / total``."""
    seen = observed.cast("double")
    return F.when(observed == 0, 0.0).otherwise(seen * F.log(seen * total / (row.cast("double") * column)))


def collocations(pairs: DataFrame, k: int = 100) -> DataFrame:
    """The k pairs with the highest log-likelihood ratio: ``rank, first_word, second_word, n, score``.

    ``pairs`` (of :func:`adjacent_pairs`) is read four times, so pass a stored table.  Only
    pairs that occur more often than chance qualify.  Totals of words in first and in second
    place come from the distinct pairs, never from their occurrences.
    """
    firsts = pairs.groupBy("first_word").agg(F.sum("n").alias("r"))
    seconds = pairs.groupBy("second_word").agg(F.sum("n").alias("c"))
    total = pairs.agg(F.sum("n").alias("t"))
    joined = pairs.join(firsts, "first_word").join(seconds, "second_word").crossJoin(total)
    exact = {name: F.col(name).cast("decimal(19,0)") for name in ("n", "t", "r", "c")}
    n, r, c, t = (F.col(name) for name in ("n", "r", "c", "t"))
    score = 2 * (_cell(n, r, c, t) + _cell(r - n, r, t - c, t) + _cell(c - n, t - r, c, t) + _cell(t - r - c + n, t - r, t - c, t))
    scored = joined.where(exact["n"] * exact["t"] > exact["r"] * exact["c"]).select(
        "first_word", "second_word", "n", F.round(score, 3).alias("score"))
    order = [F.desc("score"), F.asc("first_word"), F.asc("second_word")]
    top = scored.orderBy(*order).limit(k)
    return top.select(F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"), "first_word", "second_word", "n", "score")
