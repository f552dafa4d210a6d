"""Numeric expressions: exact means, percentages and class labels.

Money stays decimal. Means are ``sum / count`` in decimal arithmetic and then rounded half away
from zero, because rounding Spark's ``avg`` (already rounded to six places) would round twice.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F


def _decimal(col: Column, integral: bool) -> Column:
    # Integers become decimal(20,0): dividing two of those keeps 18 fractional digits, so the
    # final rounding is not preceded by an earlier one at a coarser place.
    return col.cast("decimal(20,0)") if integral else col


def exact_mean(col: Column, scale: int, precision: int = 12, integral: bool = False) -> Column:
    """Aggregate: mean of the non-null values, rounded half away from zero to ``scale`` places.

    Null when there is no value. ``integral`` marks an integer column, summed exactly and then
    divided in decimal arithmetic.
    """
    total = _decimal(F.sum(col), integral)
    mean = F.try_divide(total, F.count(col).cast("decimal(20,0)"))
    return F.round(mean, scale).cast(f"decimal({precision},{scale})")


def percent(num: Column, den: Column, scale: int, precision: int = 12, integral: bool = True) -> Column:
    """``num × 100 ÷ den`` rounded half away from zero; null when ``den`` is 0 or null.

    ``integral`` says both operands are integers; otherwise they must be decimals.
    """
    ratio = F.try_divide(_decimal(num, integral), _decimal(den, integral)) * F.lit(100)
    return F.round(ratio, scale).cast(f"decimal({precision},{scale})")


def first_match(value: Column, rules: Sequence[tuple[Column, str]], default: str) -> Column:
    """Label of the first rule whose condition holds; ``default`` otherwise, null values included."""
    out = None
    for cond, label in rules:
        out = F.when(cond, F.lit(label)) if out is None else out.when(cond, F.lit(label))
    return out.otherwise(F.lit(default)) if out is not None else F.lit(default)


def weight_class(grams: Column) -> Column:
    """< 500 Light, < 2000 Medium, < 10000 Heavy, otherwise (null included) Very Heavy."""
    return first_match(
        grams, [(grams < 500, "Light"), (grams < 2000, "Medium"), (grams < 10000, "Heavy")], "Very Heavy"
    )


def size_class(volume: Column) -> Column:
    """< 1000 Small, < 10000 Medium, otherwise (null included) Large."""
    return first_match(volume, [(volume < 1000, "Small"), (volume < 10000, "Medium")], "Large")


def frequency_segment(orders: Column) -> Column:
    """1 order One-time, 2 to 3 Occasional, 4 or more Frequent."""
    return first_match(orders, [(orders == 1, "One-time"), (orders.between(2, 3), "Occasional")], "Frequent")


def performance_tier(times_ordered: Column) -> Column:
    """≥ 100 Best Seller, ≥ 50 Popular, ≥ 10 Regular, > 0 Slow Moving, else Never Sold."""
    t = times_ordered
    return first_match(
        t, [(t >= 100, "Best Seller"), (t >= 50, "Popular"), (t >= 10, "Regular"), (t > 0, "Slow Moving")], "Never Sold"
    )


def growth_pct(current: Column, previous: Column, scale: int = 1) -> Column:
    """``(current − previous) × 100 ÷ previous``; null when previous is null or 0."""
    return percent(current - previous, previous, scale, integral=False)
