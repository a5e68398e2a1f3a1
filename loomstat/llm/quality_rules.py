"""Text quality rules as one Spark projection.

A table of thresholds over length, symbol, stop-word, word-length and line
ratios is compiled into a single boolean column.  All measures are built-in
functions, so the scan, the measures and the verdict are one stage without a
shuffle.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from loomstat.llm.columns import let, window_hashes
from loomstat.sources.tables import read_table

#: White space that separates words: space, tab, line feed, vertical tab, form feed, carriage return.
SPACE = r"[ \x09-\x0D]+"
SYMBOLS = "#*$%&|<>"
#: Frequent function words of English, French, German and Spanish.
STOP_WORDS = (
    "the", "of", "and", "a", "to", "in", "is", "it", "that", "with", "for", "was", "on", "are", "be", "this", "by",
    "le", "la", "les", "de", "des", "et", "un", "une", "est", "en", "que", "qui", "pour", "dans", "pas", "par", "avec",
    "der", "die", "das", "und", "ein", "eine", "ist", "nicht", "mit", "von", "zu", "den", "auf", "sich", "für", "im",
    "el", "los", "las", "del", "y", "se", "por", "con", "una", "su", "para", "al", "no",
)


@dataclass(frozen=True)
class Rule:
    """A text fails when ``measure`` lies outside ``least`` to ``most`` and it has ``min_words`` words or more."""

    measure: str
    least: float | None = None
    most: float | None = None
    min_words: int = 0


#: Production thresholds; measures are the columns of :func:`measure_quality` and ratios of them.
DEFAULT_RULES = (
    Rule("n_words", least=10),
    Rule("repeat_word_ratio", most=0.2),
    Rule("mean_word_chars", least=2, most=20),
    Rule("symbol_ratio", most=0.1),
    Rule("dup_line_ratio", most=0.3),
    Rule("stop_word_ratio", least=0.05, min_words=50),
)


def _covered(words: Column, span: int) -> Column:
    """How many words lie in a window of ``span`` words found twice or more; windows are compared by a 64-bit hash."""

    def count(sorted_windows: Column) -> Column:
        again = F.filter(sorted_windows, lambda w, i: (w.h == F.get(sorted_windows, i - 1).h)
                         | (w.h == F.get(sorted_windows, i + 1).h))
        starts = F.sort_array(F.transform(again, lambda w: w["at"]))
        # each repeated window adds the words up to the next one's start
        return let(starts, lambda s: F.aggregate(
            F.transform(s, lambda at, i: F.least(F.lit(span), F.coalesce(F.get(s, i + 1) - at, F.lit(span)))),
            F.lit(0), lambda total, n: total + n))

    windows = F.transform(window_hashes(words, span), lambda h, i: F.struct(h.alias("h"), i.alias("at")))
    return let(F.sort_array(windows), count)


def measure_quality(docs: DataFrame, *, text_col: str = "text", keep: tuple[str, ...] = ("doc_id",)) -> DataFrame:
    """The ``keep`` columns and the measures of each whole text.

    - ``n_words``, and ``word_chars``, the characters in words
    - ``n_symbols``: characters among ``#*$%&|<>``
    - ``n_lines`` and ``n_dup_lines``: lines with a word, and those of them equal to an earlier one
    - ``n_repeat_words``: words in five-word windows found twice or more, the first time included
    - ``n_stop_words``: words of the stop list, in lower case

    A null text has no words, lines or symbols, like an empty one.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    words = F.array_remove(F.split(text, SPACE), "")
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(r"[^ \x09-\x0D]"))
    parts = docs.select(F.struct(*keep).alias("kept"), text.alias("text"), words.alias("words"), lines.alias("lines"))
    # most texts repeat no window; only the others need their positions
    repeats = let(F.sort_array(window_hashes(F.col("words"), 5)),
                   lambda h: F.exists(F.transform(h, lambda x, i: x == F.get(h, i + 1)), lambda same: same))
    return parts.select(
        "kept.*",
        F.size("words").cast("long").alias("n_words"),
        F.length(F.array_join("words", "")).cast("long").alias("word_chars"),
        F.length(F.regexp_replace("text", f"[^{SYMBOLS}]+", "")).cast("long").alias("n_symbols"),
        F.size("lines").cast("long").alias("n_lines"),
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
        F.when(repeats, _covered(F.col("words"), 5)).otherwise(0).cast("long").alias("n_repeat_words"),
        F.size(F.filter("words", lambda w: w.isin(*STOP_WORDS))).cast("long").alias("n_stop_words"),
    )


def ratios() -> dict[str, Column]:
    """The measures that rules may name, per word or per line."""
    per_word = F.greatest(F.col("n_words"), F.lit(1))
    return {
        "n_words": F.col("n_words"),
        "repeat_word_ratio": F.col("n_repeat_words") / per_word,
        "mean_word_chars": F.col("word_chars") / per_word,
        "symbol_ratio": F.col("n_symbols") / per_word,
        "dup_line_ratio": F.col("n_dup_lines") / F.greatest(F.col("n_lines"), F.lit(1)),
        "stop_word_ratio": F.col("n_stop_words") / per_word,
    }


def passes(rules: tuple[Rule, ...] = DEFAULT_RULES) -> Column:
    """The rules compiled into one boolean column over :func:`measure_quality`'s columns."""
    known, verdict = ratios(), F.lit(True)
    for rule in rules:
        value = known[rule.measure]
        good = F.lit(True)
        if rule.least is not None:
            good = good & (value >= rule.least)
        if rule.most is not None:
            good = good & (value <= rule.most)
        verdict = verdict & (good | (F.col("n_words") < rule.min_words))
    return verdict


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Measures and verdict of every document.

    ``base_failed`` marks texts under 10 words or with more than a fifth of their
    words in repeated windows; ``kept`` says whether all rules pass.
    """
    measures = measure_quality(read_table(spark, tables_dir, "documents"))
    failed = (F.col("n_words") < 10) | (100 * F.col("n_repeat_words") > 20 * F.col("n_words"))
    return measures.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
                           failed.alias("base_failed"), (~failed & passes()).alias("kept"), "n_lines", "n_stop_words")
