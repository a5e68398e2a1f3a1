"""Line and character totals, in one pass."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loomstat.functions.text import char_count


def line_and_char_totals(lines: DataFrame, col: str = "value", by: list[str] | tuple = ()) -> DataFrame:
    """``n_lines`` (rows, nulls included) and ``n_chars`` (code points, null as 0), per ``by`` group.

    Without groups the result is one row, 0 and 0 for no input.
    """
    return lines.groupBy(*by).agg(
        F.count(F.lit(1)).cast("bigint").alias("n_lines"),
        F.coalesce(F.sum(char_count(col)), F.lit(0)).cast("bigint").alias("n_chars"),
    )
