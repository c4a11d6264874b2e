"""Exact per-group quantiles without gathering a group in one task.

Spark's exact ``percentile`` merges every distinct value of a group in one
hash map, so a group holding a third of the data would sit in one task's
memory. Here a quantile is found by rank instead:

1. count the values of each group (partial aggregation);
2. count values per (group, value bucket), buckets being fixed slices of
   the log scale, and accumulate the counts in bucket order: at most a few
   thousand rows per group;
3. keep only the buckets that hold a wanted rank, count distinct values in
   those buckets and accumulate again to pick the value at each rank.

Every step is an aggregation or a window over bounded rows, so the work
spreads over (group, value) and (group, bucket) keys rather than groups.
"""
from __future__ import annotations

from collections.abc import Mapping, Sequence

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Buckets per doubling of the value: about 1.1% wide.
_BUCKETS_PER_OCTAVE = 64


def value_bucket(value: Column) -> Column:
    """Monotone bucket of a double: equal values share a bucket, order is kept."""
    magnitude = F.floor(F.log2(F.abs(value)) * _BUCKETS_PER_OCTAVE)
    return (
        F.when(value > 0, F.lit(1 << 20) + magnitude)
        .when(value < 0, -F.lit(1 << 20) - magnitude)
        .otherwise(F.lit(0))
        .cast("bigint")
    )


def exact_quantiles(
    df: DataFrame,
    keys: Sequence[str],
    value: str,
    probabilities: Mapping[str, float],
    count_name: str = "n",
) -> DataFrame:
    """Per group: the count of non-NULL values and each named quantile.

    A quantile ``q`` interpolates linearly at position ``(n - 1) * q`` of the
    ascending values counted from 0; the median (``q = 0.5``) averages the
    two middle values. Groups without values get NULL quantiles. Groups with
    no row at all are absent.
    """
    keys = list(keys)
    groups = df.select(*keys).distinct()
    present = df.select(*keys, value).where(F.col(value).isNotNull())
    distinct = present.groupBy(*keys, value).agg(F.count(F.lit(1)).alias("_n")).withColumn(
        "_bucket", value_bucket(F.col(value))
    )
    buckets = distinct.groupBy(*keys, "_bucket").agg(F.sum("_n").alias("_bn"))
    by_group = Window.partitionBy(*keys)
    running = by_group.orderBy("_bucket").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    buckets = buckets.withColumn("_bcum", F.sum("_bn").over(running)).withColumn("_total", F.sum("_bn").over(by_group))
    # Wanted 1-based ranks: floor and ceil of each quantile's position.
    wanted = []
    for name, q in probabilities.items():
        pos = (F.col("_total") - 1) * F.lit(float(q))
        wanted.append(F.struct(F.lit(f"{name}_lo").alias("rank_name"), (F.floor(pos) + 1).cast("bigint").alias("rank")))
        wanted.append(F.struct(F.lit(f"{name}_hi").alias("rank_name"), (F.ceil(pos) + 1).cast("bigint").alias("rank")))
    located = (
        buckets.select(*keys, "_bucket", "_bn", "_bcum", "_total", F.explode(F.array(*wanted)).alias("_w"))
        .where((F.col("_bcum") - F.col("_bn") < F.col("_w.rank")) & (F.col("_w.rank") <= F.col("_bcum")))
        .select(
            *keys, "_bucket", "_total", F.col("_w.rank_name").alias("rank_name"),
            (F.col("_w.rank") - (F.col("_bcum") - F.col("_bn"))).alias("_offset"),
        )
    )
    inside = distinct.join(located.select(*keys, "_bucket").distinct(), [*keys, "_bucket"], "left_semi")
    within = Window.partitionBy(*keys, "_bucket").orderBy(value).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    inside = inside.withColumn("_vcum", F.sum("_n").over(within))
    picked = located.join(inside, [*keys, "_bucket"]).where(
        (F.col("_vcum") - F.col("_n") < F.col("_offset")) & (F.col("_offset") <= F.col("_vcum"))
    )
    names = [f"{n}_{s}" for n in probabilities for s in ("lo", "hi")]
    wide = picked.groupBy(*keys).agg(
        F.max("_total").alias(count_name),
        *[F.max(F.when(F.col("rank_name") == n, F.col(value))).alias(n) for n in names],
    )
    out = groups.join(wide, keys, "left")
    n = F.coalesce(F.col(count_name), F.lit(0)).cast("bigint")
    cols = [*(F.col(k) for k in keys), n.alias(count_name)]
    for name, q in probabilities.items():
        lo, hi = F.col(f"{name}_lo"), F.col(f"{name}_hi")
        pos = (n - 1) * F.lit(float(q))
        frac = pos - F.floor(pos)
        if q == 0.5:
            result = (lo + hi) / 2
        else:
            diff = hi - lo
            result = F.when(frac >= 0.5, hi - diff * (1 - frac)).otherwise(lo + diff * frac)
        cols.append(F.when(n > 0, result).alias(name))
    return out.select(*cols)


def nth_in_ranges(values: np.ndarray, start: np.ndarray, end: np.ndarray, nth: np.ndarray) -> np.ndarray:
    """The ``nth`` smallest (from 0) of ``values[start:end]``, for many ranges at once.

    Values are told apart by the bits of their place in order, the highest
    first. Those with a 0 move to the front and keep their order, as do those
    with a 1, so what is left of a range is one range again.
    """
    distinct, places = np.unique(values, return_inverse=True)
    found = np.zeros(len(nth), dtype=np.int64)
    for bit in reversed(range((len(distinct) - 1).bit_length())):
        ones = (places >> bit & 1).astype(bool)
        zeros_before = np.concatenate([[0], np.cumsum(~ones)])
        first, last = zeros_before[start], zeros_before[end]
        upper = nth >= last - first
        nth = np.where(upper, nth - (last - first), nth)
        start = np.where(upper, zeros_before[-1] + start - first, first)
        end = np.where(upper, zeros_before[-1] + end - last, last)
        found += upper.astype(np.int64) << bit
        places = np.concatenate([places[~ones], places[ones]])
    return distinct[found]
