"""Column expressions shared by the operators that use built-in functions only."""

from __future__ import annotations

import string
from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with ``value`` computed once, however often the body uses it."""
    return F.get(F.transform(F.array(value), body), F.lit(0))


def ascii_lower(text: Column) -> Column:
    """Lower-case A to Z and leave every other letter as it is."""
    return F.when(F.octet_length(text) == F.length(text), F.lower(text)).otherwise(
        F.translate(text, string.ascii_uppercase, string.ascii_lowercase))


def window_hashes(words: Column, span: int) -> Column:
    """A 64-bit hash for each window of ``span`` words; empty for fewer words.  The array holds no nulls."""
    count = F.greatest(F.size(words) - span + 1, F.lit(0))
    windows = F.arrays_zip(*(F.slice(words, F.lit(k + 1), count).alias(f"w{k}") for k in range(span)))
    return F.transform(windows, lambda window: F.xxhash64(window))
