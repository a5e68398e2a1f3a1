"""Reproducible synthetic columns keyed by an id column.

Each generator is a projection over its input rows (no shuffle): the value of
a row depends only on the seed and the row's id.  Use ``spark.range`` as the
input to generate from nothing, or an existing table to attach one draw per
row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loomstat.functions import random as R


def doubles(df: DataFrame, id_col: str = "id", lo: float = 0.0, hi: float = 1.0, seed: int = 42,
            streams: int | None = None) -> DataFrame:
    """``id, value`` uniform in [lo, hi).

    With ``streams``, rows are dealt to ``stream = id mod streams`` and stream k
    draws with seed k, so the streams are independently seeded sequences.
    """
    ident = F.col(id_col).cast("bigint")
    if streams:
        stream = F.pmod(ident, F.lit(int(streams))).cast("int")
        seeded = F.xxhash64(stream.cast("bigint"), F.lit("doubles"), ident)
        u = F.shiftrightunsigned(seeded, 11).cast("double") * F.lit(2.0 ** -53)
        value = F.lit(float(lo)) + F.lit(float(hi) - float(lo)) * u
        return df.select(ident.alias("id"), stream.alias("stream"), value.alias("value"))
    return df.select(ident.alias("id"), R.uniform(lo, hi, seed, "doubles", ident).alias("value"))


def strings(df: DataFrame, alphabet: str, min_len: int, max_len: int, id_col: str = "id", seed: int = 42,
            name: str = "value") -> DataFrame:
    """``id, <name>``: a string of uniform length in [min_len, max_len] over ``alphabet``."""
    ident = F.col(id_col).cast("bigint")
    return df.select(ident.alias("id"), R.random_string(alphabet, min_len, max_len, seed, "strings", ident).alias(name))


def integers(df: DataFrame, lo: int, hi: int, id_col: str = "id", seed: int = 42, name: str = "n") -> DataFrame:
    """``<id_col>, <name>``: a whole number from lo to hi, both included."""
    ident = F.col(id_col).cast("bigint")
    return df.select(ident.alias(id_col), R.random_int(lo, hi, seed, "integers", ident).alias(name))


def noisy_line(df: DataFrame, id_col: str = "id", intercept: float = 5.0, slope: float = 2.0,
               lo: float = -10.0, hi: float = 10.0, seed: int = 42) -> DataFrame:
    """Add ``x`` uniform in [lo, hi) and ``y = intercept + slope·x + e``, e standard normal."""
    ident = F.col(id_col).cast("bigint")
    x = R.uniform(lo, hi, seed, "line:x", ident)
    e = R.standard_normal(seed, "line:noise", ident)
    return df.withColumn("x", x).withColumn("y", F.lit(float(intercept)) + F.lit(float(slope)) * F.col("x") + e)
