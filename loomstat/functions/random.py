"""Seeded, partition-independent random draws.

Every draw is a hash of ``(seed, tag, keys...)`` with ``xxhash64``, so a value
depends only on the seed, a tag naming the stream and the row's keys: never on
partitioning, task order or retries.  This differs from ``rand(seed)``, whose
values change with the partition count.  Draws with different tags or seeds
are independent streams.  The values are test data, not secrets.
"""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

# symbol sets the string generators draw from: ASCII letters, digits, and tokens' extra "!@#"
LETTERS = "abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ"
DIGITS = "0123456789"
ALNUM = LETTERS + DIGITS
TOKEN_SYMBOLS = ALNUM + "!@#"

_TWO_POW_MINUS_53 = 2.0 ** -53


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def uniform01(seed: int, tag: str, *keys) -> Column:
    """Uniform double in [0, 1) from the top 53 bits of ``xxhash64(seed, tag, keys...)``."""
    h = F.xxhash64(F.lit(int(seed)).cast("bigint"), F.lit(tag), *[_col(k) for k in keys])
    return F.shiftrightunsigned(h, 11).cast("double") * F.lit(_TWO_POW_MINUS_53)


def uniform(lo: float, hi: float, seed: int, tag: str, *keys) -> Column:
    """Uniform double in [lo, hi)."""
    return F.lit(float(lo)) + F.lit(float(hi) - float(lo)) * uniform01(seed, tag, *keys)


def random_int(lo: int, hi: int, seed: int, tag: str, *keys) -> Column:
    """Uniform whole number from lo to hi, both included, as BIGINT."""
    span = int(hi) - int(lo) + 1
    return (F.lit(int(lo)) + F.floor(uniform01(seed, tag, *keys) * F.lit(span))).cast("bigint")


def standard_normal(seed: int, tag: str, *keys) -> Column:
    """Standard normal draw by the Box-Muller transform of two independent uniforms."""
    u1 = uniform01(seed, f"{tag}:radius", *keys)
    u2 = uniform01(seed, f"{tag}:angle", *keys)
    return F.sqrt(F.lit(-2.0) * F.log(F.lit(1.0) - u1)) * F.cos(F.lit(2.0 * math.pi) * u2)


def random_string(alphabet: str, min_len: int, max_len: int, seed: int, tag: str, *keys) -> Column:
    """String of uniform length in [min_len, max_len], characters drawn independently from ``alphabet``."""
    if min_len < 1 or max_len < min_len:
        raise ValueError("need 1 <= min_len <= max_len")
    length = random_int(min_len, max_len, seed, f"{tag}:len", *keys).cast("int")
    symbols = F.array(*[F.lit(ch) for ch in alphabet])
    size = len(alphabet)

    def pick(j: Column) -> Column:
        idx = F.floor(uniform01(seed, tag, *keys, j) * F.lit(size)).cast("int") + F.lit(1)
        return F.element_at(symbols, idx)

    return F.array_join(F.transform(F.sequence(F.lit(1), length), pick), "")


def fixed_string(alphabet: str, length: int, seed: int, tag: str, *keys) -> Column:
    """String of exactly ``length`` characters drawn independently from ``alphabet``."""
    return random_string(alphabet, length, length, seed, tag, *keys)
