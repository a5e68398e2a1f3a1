"""A filter of fixed size that lets a task skip most rows whose id is not wanted.

It passes every wanted id and some others, more of them the more ids it holds, so a
join has to follow.  What it saves is moving the texts of all other rows to that join.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

FILTER_BITS = 1 << 25


def id_filter(ids: DataFrame) -> np.ndarray:
    """A bitmap in which the bit of every value of the column ``id`` is set."""
    word = F.floor(F.pmod("id", F.lit(FILTER_BITS)) / 64)
    rows = ids.groupBy(word).agg(F.bit_or(F.expr("shiftleft(1L, cast(pmod(id, 64) as int))")))
    bits = np.zeros(FILTER_BITS // 64, np.int64)
    for at, value in rows.collect():  # at most one row for every 64 bits
        bits[at] = value
    return bits


def wanted_rows(batches: Iterable[pa.RecordBatch], wanted: np.ndarray) -> Iterator[pa.RecordBatch]:
    """The rows whose first column, an id without nulls, passes the filter."""
    for batch in batches:
        at = np.mod(batch.column(0).to_numpy(zero_copy_only=False), FILTER_BITS).astype(np.int64)
        yield batch.filter(pa.array((wanted[at >> 6] >> (at & 63) & 1).astype(bool)))
