"""Plumbing shared by operators that process text in Arrow batches."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import pyarrow as pa


def arrow_rows(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple]:
    """The rows of Arrow batches as tuples, converted in slices so that one slice of long texts is held at a time."""
    for batch in batches:
        for start in range(0, batch.num_rows, 256):
            part = batch.slice(start, 256)
            yield from zip(*(column.to_pylist() for column in part.columns))


def arrow_batches(rows: Iterable[tuple], schema: pa.Schema, max_rows: int = 4096,
                  max_bytes: int = 8 << 20) -> Iterator[pa.RecordBatch]:
    """Gather tuples into Arrow batches of bounded row count and, for binary and string values, bounded size."""
    wide = [i for i, field in enumerate(schema) if pa.types.is_binary(field.type) or pa.types.is_string(field.type)]
    pending: list[tuple] = []
    size = 0
    for row in rows:
        pending.append(row)
        size += sum(len(row[i]) for i in wide if row[i] is not None)
        if len(pending) >= max_rows or size >= max_bytes:
            yield _batch(pending, schema)
            pending, size = [], 0
    if pending:
        yield _batch(pending, schema)


def _batch(rows: list[tuple], schema: pa.Schema) -> pa.RecordBatch:
    columns = [pa.array(values, field.type) for values, field in zip(zip(*rows), schema)]
    return pa.RecordBatch.from_arrays(columns, schema=schema)
