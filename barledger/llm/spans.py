"""Text forms of found spans."""

from __future__ import annotations

from bisect import bisect_left
from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

SPANS = "array<struct<kind string, start int, end int, detail string>>"


def count_kind(spans: Column, kind: str) -> Column:
    """How many of the spans are of a kind."""
    return F.size(F.filter(spans, lambda s: s["kind"] == kind)).cast("long")


def spans_text(spans: Column, kinds: list[str] | None = None) -> Column:
    """``kind:start:end`` of all spans, or of those of some kinds, in their order, joined by commas."""
    if kinds:
        spans = F.filter(spans, lambda s: s["kind"].isin(kinds))
    return F.concat_ws(",", F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])))


def in_order(spans: list[tuple], kinds: list[str]) -> list[tuple]:
    """Distinct spans by start, then by the place of their kind in ``kinds``, then by end."""
    return sorted({s[:3]: s for s in spans}.values(), key=lambda s: (s[1], kinds.index(s[0]), s[2]))


def overlap_test(spans: list[tuple]) -> Callable[[int, int], bool]:
    """Tells whether a stretch of text overlaps any of ``spans``, in logarithmic time."""
    starts, ends = [], []
    for _, start, end, _ in sorted(spans, key=lambda s: s[1]):
        if ends and start < ends[-1]:
            ends[-1] = max(ends[-1], end)
        else:
            starts.append(start)
            ends.append(end)

    def overlaps(start: int, end: int) -> bool:
        last = bisect_left(starts, end) - 1
        return last >= 0 and start < ends[last]
    return overlaps
