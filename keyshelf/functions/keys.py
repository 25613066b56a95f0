"""Key comparisons and key-range routing.

Keys are strings compared by Spark's default binary collation, which orders
UTF-8 bytes and therefore Unicode code points; Python's ``sorted`` on ``str``
agrees, so split points can be ordered on the driver.
"""

from __future__ import annotations

import json
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

KEY = "_id"

# Above this many split points the routing expression switches from an
# unrolled comparison tree (whole-stage codegen) to a binary search over an
# array literal, which keeps the plan small for tables with many ranges.
TREE_LIMIT = 128


def ordered_bounds(start: str | None, end: str | None) -> tuple[str | None, str | None]:
    """Swap a reversed pair of bounds so that start <= end."""
    if start is not None and end is not None and start > end:
        return end, start
    return start, end


def key_predicate(key: Column, start: str | None, end: str | None) -> Column | None:
    """Inclusive bounds on the key; ``None`` when neither bound is given."""
    start, end = ordered_bounds(start, end)
    cond = None
    if start is not None:
        cond = key >= F.lit(start)
    if end is not None:
        upper = key <= F.lit(end)
        cond = upper if cond is None else cond & upper
    return cond


def check_split_points(split_points: Sequence[str]) -> list[str]:
    points = list(split_points)
    for a, b in zip(points, points[1:]):
        if not a < b:
            raise ValueError(f"split points must be strictly increasing: {a!r} >= {b!r}")
    if any(p is None for p in points):
        raise ValueError("split points cannot be null")
    return points


def _tree(key: Column, points: list[str], lo: int, hi: int) -> Column:
    # number of points[lo:hi] that are <= key, plus lo
    if lo == hi:
        return F.lit(lo)
    mid = (lo + hi) // 2
    return F.when(key < F.lit(points[mid]), _tree(key, points, lo, mid)).otherwise(
        _tree(key, points, mid + 1, hi)
    )


def _binary_search(key: Column, points: list[str]) -> Column:
    # One literal: Spark goes through the plan at every step of a query, and thousands of literals make that slow.
    arr = F.from_json(F.lit(json.dumps(points)), "array<string>")
    steps = max(1, len(points).bit_length())
    init = F.struct(F.lit(0).alias("lo"), F.lit(len(points)).alias("hi"))

    def step(acc, _):
        mid = F.floor((acc["lo"] + acc["hi"]) / 2).cast("int")
        go_right = F.element_at(arr, mid + 1) <= key
        moved = F.when(
            go_right, F.struct((mid + 1).alias("lo"), acc["hi"].alias("hi"))
        ).otherwise(F.struct(acc["lo"].alias("lo"), mid.alias("hi")))
        return F.when(acc["lo"] < acc["hi"], moved).otherwise(acc)

    return F.aggregate(F.sequence(F.lit(1), F.lit(steps)), init, step)["lo"]


def range_id_of(key: Column, split_points: Sequence[str]) -> Column:
    """The range holding ``key``: the number of split points <= key.

    A key equal to a split point opens that range.  Range 0 lies below every
    split point.  Null keys route to range 0.
    """
    points = check_split_points(split_points)
    if not points:
        return F.lit(0).cast("int")
    if len(points) <= TREE_LIMIT:
        expr = _tree(key, points, 0, len(points))
    else:
        expr = _binary_search(key, points)
    return F.when(key.isNull(), F.lit(0)).otherwise(expr).cast("int")


def range_bounds_for(split_points: Sequence[str], start: str | None, end: str | None) -> tuple[int, int]:
    """Inclusive range ids that can hold keys in [start, end]; used for partition pruning."""
    import bisect

    points = list(split_points)
    start, end = ordered_bounds(start, end)
    lo = 0 if start is None else bisect.bisect_right(points, start)
    hi = len(points) if end is None else bisect.bisect_right(points, end)
    return lo, hi


def key_after_prefix(prefix: str) -> str | None:
    """The least key above every key that starts with ``prefix``; None when there is none."""
    for at in range(len(prefix) - 1, -1, -1):
        code = ord(prefix[at]) + 1
        if code <= 0x10FFFF:
            # No key holds a code point from 0xD800 to 0xDFFF.
            return prefix[:at] + chr(0xE000 if 0xD800 <= code <= 0xDFFF else code)
    return None
