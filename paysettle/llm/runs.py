"""Runs of equal keys in sorted Arrow batches, so that a task can work key by key."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

Run = tuple[tuple, dict[str, np.ndarray]]


def pieces(batches: Iterator[pa.RecordBatch], *keys: str) -> Iterator[Run]:
    """Each run's keys and columns; a run that goes on in the next batch comes in several pieces."""
    for batch in batches:
        if not batch.num_rows:
            continue
        columns = {name: batch.column(name).to_numpy(zero_copy_only=False) for name in batch.schema.names}
        changes = np.zeros(batch.num_rows - 1, dtype=bool)
        for key in keys:
            changes |= columns[key][1:] != columns[key][:-1]
        cuts = [0, *(np.flatnonzero(changes) + 1).tolist(), batch.num_rows]
        for a, b in zip(cuts, cuts[1:]):
            yield tuple(columns[key][a] for key in keys), {name: column[a:b] for name, column in columns.items()}


def whole(batches: Iterator[pa.RecordBatch], *keys: str) -> Iterator[Run]:
    """Each run in one piece; only for keys whose number of rows is bounded."""
    last, parts = None, []
    for key, columns in pieces(batches, *keys):
        if parts and key != last:
            yield last, _joined(parts)
            parts = []
        last = key
        parts.append(columns)
    if parts:
        yield last, _joined(parts)


def _joined(parts: list[dict[str, np.ndarray]]) -> dict[str, np.ndarray]:
    return parts[0] if len(parts) == 1 else {name: np.concatenate([p[name] for p in parts]) for name in parts[0]}
