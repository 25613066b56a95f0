"""Keys at exact ranks without sorting the whole table in one task.

The key column is cut into buckets by sampled bounds (each about
``bucket_rows`` keys, but never more than ``max_buckets`` buckets), buckets are
counted with one partially aggregated ``groupBy``, and only the buckets that
hold a wanted rank are ranked with a window, each in its own task.  A bucket
that is still too large is cut again in the same way, reading only its keys.
The sample and the list of bounds are bounded whatever the table size; the
result is exact.
"""

from __future__ import annotations

import bisect
import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import Window

from keyshelf.functions.keys import KEY, range_id_of
from keyshelf.operators.splits import sampled_split_points

BUCKET_ROWS = 1_000_000
MAX_BUCKETS = 1000


def keys_at_ranks(
    df: DataFrame,
    ranks: Sequence[int],
    *,
    key: str = KEY,
    n_rows: int | None = None,
    bucket_rows: int = BUCKET_ROWS,
    max_buckets: int = MAX_BUCKETS,
    seed: int = 29,
) -> dict[int, str]:
    """{rank: key} for 0-based ranks of the ascending key column (keys unique)."""
    wanted = sorted(set(int(r) for r in ranks))
    if not wanted:
        return {}
    keys = df.select(key)
    n = n_rows if n_rows is not None else keys.count()
    if wanted[0] < 0 or wanted[-1] >= n:
        raise ValueError(f"ranks must lie in [0, {n})")
    n_buckets = min(max_buckets, max(1, math.ceil(n / bucket_rows)))
    # Bucket bounds only bound the work per task, so a small sample suffices.
    bounds = (
        sampled_split_points(keys, n_buckets, key=key, seed=seed, n_rows=n, per_range=8) if n_buckets > 1 else []
    )
    bucketed = keys.withColumn("_b", range_id_of(F.col(key), bounds))
    counts = {r["_b"]: r["n"] for r in bucketed.groupBy("_b").agg(F.count(F.lit(1)).alias("n")).collect()}
    starts, acc = [], 0
    order = sorted(counts)
    for b in order:
        starts.append(acc)
        acc += counts[b]
    targets: dict[int, list[tuple[int, int]]] = {}
    for r in wanted:
        i = bisect.bisect_right(starts, r) - 1
        b = order[i]
        targets.setdefault(b, []).append((r - starts[i], r))
    found: dict[int, str] = {}
    for b in [b for b in targets if 2 * bucket_rows < counts[b] < n]:
        inside = keys
        if b > 0:
            inside = inside.where(F.col(key) >= bounds[b - 1])
        if b < len(bounds):
            inside = inside.where(F.col(key) < bounds[b])
        picked = dict(targets.pop(b))
        nested = keys_at_ranks(
            inside, list(picked), key=key, n_rows=counts[b], bucket_rows=bucket_rows, max_buckets=max_buckets, seed=seed
        )
        found |= {picked[pos]: k for pos, k in nested.items()}
    if not targets:
        return found
    local = [(b, pos, r) for b, items in targets.items() for pos, r in items]
    picks = F.array(*[F.struct(F.lit(b).alias("b"), F.lit(p).alias("p"), F.lit(r).alias("r")) for b, p, r in local])
    ranked = bucketed.where(F.col("_b").isin(list(targets))).withColumn(
        "_p", F.row_number().over(Window.partitionBy("_b").orderBy(key)) - 1
    )
    hits = ranked.join(
        F.broadcast(bucketed.sparkSession.range(1).select(F.explode(picks).alias("t")).select("t.*")),
        (F.col("_b") == F.col("b")) & (F.col("_p") == F.col("p")),
    )
    return found | {row["r"]: row[key] for row in hits.select("r", key).collect()}
