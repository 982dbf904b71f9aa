"""Rows in and out of the Arrow batches that ``mapInArrow`` passes."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import pyarrow as pa


def rows(batches: Iterable[pa.RecordBatch], *names: str) -> Iterator[tuple]:
    """The named columns of every row, as tuples."""
    for batch in batches:
        yield from zip(*(batch.column(name).to_pylist() for name in names))


def batched(found: Iterable[tuple], schema: pa.Schema, size: int = 2000) -> Iterator[pa.RecordBatch]:
    """Record batches of at most ``size`` rows from tuples in schema order."""
    kept: list[tuple] = []
    for row in found:
        kept.append(row)
        if len(kept) == size:
            yield _batch(kept, schema)
            kept = []
    if kept:
        yield _batch(kept, schema)


def _batch(kept: list[tuple], schema: pa.Schema) -> pa.RecordBatch:
    return pa.record_batch([pa.array(column, type=field.type) for column, field in zip(zip(*kept), schema)],
                           schema=schema)
