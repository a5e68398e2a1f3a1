"""Summaries of repeated run-time measurements."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SERIES_KEYS = ["python_version", "label"]


def means(timings: DataFrame, id_col: str = "measurement_id", value: str = "seconds",
          keys: list[str] | tuple = ("python_version", "label", "dataset")) -> DataFrame:
    """Mean of each group's non-null measurements, a measurement counted once per id.

    Rows repeated under one id are exact copies, so they are dropped with a
    hash ``distinct`` that already removes copies within each partition before
    the shuffle.  ``keys, n, mean_seconds``; groups without a usable value give
    no row.
    """
    keys = list(keys)
    once = timings.select(id_col, *keys, value).distinct()
    return (
        once.where(F.col(value).isNotNull())
        .groupBy(*keys)
        .agg(F.count(F.lit(1)).cast("bigint").alias("n"), F.avg(value).alias("mean_seconds"))
    )


def series(mean_rows: DataFrame, keys: list[str] | tuple = SERIES_KEYS, item: str = "dataset") -> DataFrame:
    """One ordered series per key: ``keys, series`` of ``(dataset, mean_seconds)`` by dataset name."""
    entries = F.collect_list(F.struct(F.col(item).alias("dataset"), F.col("mean_seconds").alias("mean_seconds")))
    return mean_rows.groupBy(*keys).agg(F.array_sort(entries).alias("series"))


def keep_labels(series_rows: DataFrame, substrings: list[str], col: str = "label") -> DataFrame:
    """Rows whose ``col`` contains any of ``substrings``, case-sensitively."""
    cond = F.lit(False)
    for s in substrings:
        cond = cond | F.col(col).contains(s)
    return series_rows.where(cond)


def speedup(mean_rows: DataFrame, baseline_label: str, keys: list[str] | tuple = ("python_version", "dataset")) -> DataFrame:
    """Each method's speed-up over ``baseline_label`` on the same keys:
    ``keys, label, mean_seconds, baseline_seconds, speedup = baseline / mean``.

    The baseline is one row per key, joined back to every method of that key;
    a key without a baseline measurement gives null speed-ups.
    """
    keys = list(keys)
    base = mean_rows.where(F.col("label") == baseline_label).select(*keys, F.col("mean_seconds").alias("baseline_seconds"))
    joined = mean_rows.join(base, keys, "left")
    ratio = F.when(F.col("mean_seconds") > 0, F.col("baseline_seconds") / F.col("mean_seconds"))
    return joined.select(*keys, "label", "mean_seconds", "baseline_seconds", ratio.alias("speedup"))
