"""Whole groups from sorted Arrow batches."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa


def whole_groups(batches: Iterable[pa.RecordBatch], keys: int) -> Iterator[tuple[pa.Table, np.ndarray]]:
    """Tables of whole groups, each with the rows where its groups begin, and its length last.

    Groups are runs of rows that agree in the first ``keys`` columns, which are
    whole numbers without nulls. One table holds all groups that end in a
    batch, so small groups are worked on together and only a group that spans
    batches waits for its end.
    """
    held: list[pa.RecordBatch] = []

    def grouped(rows: list[pa.RecordBatch]) -> tuple[pa.Table, np.ndarray]:
        whole = pa.Table.from_batches(rows).combine_chunks()
        return whole, np.concatenate([[0], _changes(whole, keys), [len(whole)]])

    for batch in batches:
        if not len(batch):
            continue
        if held and any(held[-1].column(i)[-1] != batch.column(i)[0] for i in range(keys)):
            yield grouped(held)
            held = []
        last = int(np.append(0, _changes(batch, keys))[-1])
        if last:
            yield grouped([*held, batch.slice(0, last)])
            held = []
        held.append(batch.slice(last))
    if held:
        yield grouped(held)


def _changes(rows: pa.Table | pa.RecordBatch, keys: int) -> np.ndarray:
    """The rows that differ in a key from the row before."""
    values = [rows.column(i).to_numpy() for i in range(keys)]
    return np.flatnonzero(np.any([v[1:] != v[:-1] for v in values], axis=0)) + 1
