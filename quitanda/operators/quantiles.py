"""Exact order statistics of a numeric column without gathering the column anywhere.

The interval that holds a wanted rank is split into equal buckets, the rows in each are counted, and the search
goes on in the bucket with the rank, between the smallest and the largest value found there, until that bucket
holds a single value. Each pass returns at most ``BUCKETS`` small rows and narrows the interval by that factor.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BUCKETS = 4096


def order_statistics(values: DataFrame, col: str, ranks: Sequence[int], n: int, buckets: int = BUCKETS) -> dict[int, float]:
    """Values at the given 0-based ``ranks`` of the sorted non-null ``col`` of ``values`` (``n`` rows)."""
    for k in ranks:
        if not 0 <= k < n:
            raise ValueError(f"rank {k} outside 0..{n - 1}")
    out: dict[int, float] = {}
    if not ranks:
        return out
    c = F.col(col)
    ends = values.agg(F.min(c).alias("low"), F.max(c).alias("high")).first()
    open_intervals = [(ends["low"], ends["high"], 0, sorted(set(ranks)))]
    while open_intervals:
        low, high, below, wanted = open_intervals.pop()
        if low == high:
            out.update(dict.fromkeys(wanted, float(low)))
            continue
        # Halves keep the width finite for the largest doubles; the last bucket takes the upper end.
        share = (c / 2 - F.lit(low / 2)) / F.lit(high / 2 - low / 2)
        bucket = F.least(F.floor(share * buckets), F.lit(buckets - 1))
        counted = values.where(c.between(low, high)).groupBy(bucket.alias("bucket"))
        found = counted.agg(F.count("*").alias("n"), F.min(c).alias("low"), F.max(c).alias("high")).collect()
        for row in sorted(found, key=lambda r: r["bucket"]):
            inside = [k for k in wanted if below <= k < below + row["n"]]
            if inside:
                open_intervals.append((row["low"], row["high"], below, inside))
            below += row["n"]
    return out


def exact_median(values: DataFrame, col: str, n: int, **kw) -> float | None:
    """Median of ``n`` non-null values: the middle one, or the mean of the two middle ones."""
    if n == 0:
        return None
    low, high = (n - 1) // 2, n // 2
    got = order_statistics(values, col, [low, high], n, **kw)
    return (got[low] + got[high]) / 2.0
