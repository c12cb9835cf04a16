"""Reading the groups of a partition whose rows arrive sorted by key."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np


def sorted_runs(batches: Iterable, keys: list[str], values: list[str]) -> Iterator[tuple[tuple, list[np.ndarray]]]:
    """Yield (key, value columns) for each run of equal keys in Arrow batches of numbers.

    Runs may span batches. Only one run is held at a time, so rows must arrive sorted by key
    and a run must fit in a task's memory.
    """
    key, parts = None, []
    for batch in batches:
        if not batch.num_rows:
            continue
        k = [batch.column(c).to_numpy(zero_copy_only=False) for c in keys]
        v = [batch.column(c).to_numpy(zero_copy_only=False) for c in values]
        change = np.zeros(batch.num_rows, dtype=bool)
        change[0] = True
        for col in k:
            change[1:] |= col[1:] != col[:-1]
        starts = np.flatnonzero(change)
        for s, e in zip(starts, [*starts[1:], batch.num_rows]):
            here = tuple(col[s].item() for col in k)
            if here != key:
                if parts:
                    yield key, [np.concatenate(c) for c in zip(*parts)]
                key, parts = here, []
            parts.append([col[s:e] for col in v])
    if parts:
        yield key, [np.concatenate(c) for c in zip(*parts)]
