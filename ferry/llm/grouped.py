"""Arrow batches of sorted rows, cut so that groups stay whole. For steps that run Python over partitions."""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


def group_starts(rows: pa.Table, keys: Sequence[str]) -> np.ndarray:
    """Positions at which any of ``keys`` changes, and 0. The keys must have no NULL."""
    changed = np.ones(len(rows), bool)
    changed[1:] = False
    for key in keys:
        column = rows[key].combine_chunks()
        changed[1:] |= pc.not_equal(column[1:], column[:-1]).to_numpy(zero_copy_only=False)
    return np.flatnonzero(changed)


def whole_groups(batches: Iterator[pa.RecordBatch], keys: Sequence[str]) -> Iterator[pa.Table]:
    """The same rows, in tables that never divide rows alike in ``keys``. Only one unfinished group is held back."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        if not len(batch):
            continue
        held.append(batch)
        ends = pa.Table.from_batches([held[0].slice(0, 1), batch.slice(len(batch) - 1)])
        if len(group_starts(ends, keys)) > 1:
            rows = pa.Table.from_batches(held)
            last = int(group_starts(rows, keys)[-1])
            yield rows.slice(0, last)
            held = rows.slice(last).combine_chunks().to_batches()
    if held:
        yield pa.Table.from_batches(held)
