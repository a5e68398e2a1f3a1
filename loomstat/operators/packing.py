"""Packing ordered words into fixed-width lines, and unpacking them again.

A packed text is ``key, line_no, line, n_words``: tokens in order, ``width``
per line, the last line holding 1 to ``width``.  Positions come from
``ordering``, so a key holding a large share of all words is numbered by
many tasks; each line then gathers at most ``width`` tokens.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loomstat.functions.text import raw_tokens
from loomstat.operators.ordering import number_rows, number_sorted

LINE_WIDTH = 5


def split_tokens(df: DataFrame, col: str, keep: list[str] | tuple = (), name: str = "token", idx: str = "tidx") -> DataFrame:
    """One row per white-space token of ``col``: ``keep`` columns, ``idx`` (0-based) and ``name``."""
    return df.select(*keep, F.posexplode(raw_tokens(col)).alias(idx, name))


def pack_numbered(numbered: DataFrame, by: list[str] | tuple, pos: str = "pos", token: str = "token",
                  width: int = LINE_WIDTH) -> DataFrame:
    """Gather tokens with dense 0-based positions into lines: ``by, line_no, line, n_words``."""
    by = list(by)
    ordered = F.array_sort(F.collect_list(F.struct(F.col(pos).alias("p"), F.col(token).alias("t"))))
    return numbered.groupBy(*by, (F.floor(F.col(pos) / width) + 1).cast("bigint").alias("line_no")).agg(
        F.array_join(F.transform(ordered, lambda s: s["t"]), " ").alias("line"),
        F.count(F.lit(1)).cast("int").alias("n_words"),
    )


def pack_tokens(
    tokens: DataFrame,
    order: list,
    by: list[str] | tuple = (),
    chunk: list[Column] | tuple = (),
    token: str = "token",
    width: int = LINE_WIDTH,
) -> DataFrame:
    """Number tokens in ``order`` within each ``by`` group and pack them ``width`` per line."""
    numbered = number_rows(tokens, order, by, chunk, name="_pos")
    return pack_numbered(numbered, by, "_pos", token, width)


def unpack_lines(lines: DataFrame, by: list[str], line_no: str = "line_no", line: str = "line") -> DataFrame:
    """Split packed lines back into ordered words: ``by, pos (from 1), word``.

    Empty or blank lines give no words and leave no gap in ``pos``.
    """
    numbered = number_sorted(lines.select(*by, line_no, line), [line_no], by, name="_pos",
                             expand=lambda sorted_lines: split_tokens(sorted_lines, line, keep=by, name="word"))
    return numbered.select(*by, (F.col("_pos") + 1).alias("pos"), "word")


def line_changes(stored: DataFrame, new: DataFrame, by: list[str]) -> DataFrame:
    """Rows that turn ``stored`` lines into ``new`` ones: ``by, line_no, line, action``.

    ``action`` is 'insert' (key only in new), 'update' (text differs) or
    'delete' (key only in stored); equal lines give no row.
    """
    keys = [*by, "line_no"]
    s = stored.select(*keys, F.col("line").alias("_old")).dropDuplicates(keys)
    n = new.select(*keys, F.col("line").alias("_new"))
    j = s.join(n, keys, "full_outer")
    action = (
        F.when(F.col("_old").isNull(), F.lit("insert"))
        .when(F.col("_new").isNull(), F.lit("delete"))
        .when(F.col("_old") != F.col("_new"), F.lit("update"))
    )
    return j.select(*keys, F.col("_new").alias("line"), action.alias("action")).where(F.col("action").isNotNull())


def apply_line_changes(stored: DataFrame, changes: DataFrame, by: list[str]) -> DataFrame:
    """Upsert ``changes`` into ``stored`` lines by ``(by, line_no)``; deletes remove the key."""
    keys = [*by, "line_no"]
    kept = stored.select(*keys, "line").dropDuplicates(keys).join(changes.select(*keys), keys, "left_anti")
    upserts = changes.where(F.col("action") != "delete").select(*keys, "line")
    return kept.unionByName(upserts)
