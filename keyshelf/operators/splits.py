"""Choosing split points from the data.

Three ways, from cheapest to exact:

* :func:`sampled_split_points` - quantiles of a Bernoulli sample of the keys;
  one scan of the key column, no sort of the table.
* :func:`keyshelf.operators.verify.recovered_split_points` - the least key of
  each written range, read back from a key-ranged table (split points "as
  written").
* :func:`keyshelf.operators.rank.keys_at_ranks` - keys at exact ranks,
  without sorting the whole table in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import Window

from keyshelf.functions.keys import KEY

# Sampled keys per wanted range; the rank error of a sample quantile shrinks
# with the square root of the sample size.
SAMPLE_PER_RANGE = 64


def quantiles_of_sample(sample: DataFrame, key: str, n_ranges: int) -> list[str]:
    """Cut a (small, bounded) sample of keys into ``n_ranges`` equal parts.

    The sample is ranked in one task; callers keep it to a bounded size.
    """
    whole = Window.partitionBy()
    ranked = sample.select(
        key,
        F.row_number().over(Window.orderBy(key)).alias("_r"),
        F.count(F.lit(1)).over(whole).alias("_m"),
    )
    # Cut i falls on row floor(m * i / n) + 1; each row finds the first cut that can fall on it.
    first = F.expr(f"((_r - 1) * {n_ranges} + _m - 1) div _m")
    picks = ranked.withColumn("_i", first).where(
        F.col("_i").between(1, n_ranges - 1) & F.expr(f"_m * _i div {n_ranges} = _r - 1")
    )
    keys = [r[0] for r in picks.orderBy("_i").select(key).collect()]
    out: list[str] = []
    for k in keys:
        if k is not None and (not out or k > out[-1]):
            out.append(k)
    return out


def sampled_split_points(
    df: DataFrame,
    n_ranges: int,
    *,
    key: str = KEY,
    seed: int = 17,
    n_rows: int | None = None,
    per_range: int = SAMPLE_PER_RANGE,
) -> list[str]:
    """About ``n_ranges`` equal key ranges from a bounded sample of the keys.

    The sample holds roughly ``SAMPLE_PER_RANGE * n_ranges`` keys whatever the
    table size, so only a bounded number of keys ever reaches one task.
    """
    if n_ranges <= 1:
        return []
    n = n_rows if n_rows is not None else df.count()
    if n == 0:
        return []
    fraction = min(1.0, per_range * n_ranges / n)
    keys = df.select(key).where(F.col(key).isNotNull())
    if fraction < 1.0:
        keys = keys.sample(fraction=fraction, seed=seed)
    return quantiles_of_sample(keys, key, n_ranges)
