"""Spans of a text, and how a document's spans are written down."""

from __future__ import annotations

import hashlib
from bisect import bisect_left
from collections.abc import Callable, Iterable

#: Kind, start and end (exclusive), in code points.
Span = tuple[str, int, int]


def joined(spans: Iterable[Span]) -> str:
    """`kind:start:end` of each span, joined by commas."""
    return ",".join(f"{kind}:{start}:{end}" for kind, start, end in spans)


def digest(spans: Iterable[Span]) -> str:
    return hashlib.sha256(joined(spans).encode()).hexdigest()


def free_of(taken: Iterable[Span]) -> Callable[[int, int], bool]:
    """A test whether a range (start, end) overlaps none of the spans, by binary search."""
    starts: list[int] = []
    ends: list[int] = []
    for start, end in sorted(span[1:] for span in taken):
        if ends and start < ends[-1]:
            ends[-1] = max(ends[-1], end)
        else:
            starts.append(start)
            ends.append(end)

    def free(start: int, end: int) -> bool:
        before = bisect_left(starts, end)
        return before == 0 or ends[before - 1] <= start

    return free
