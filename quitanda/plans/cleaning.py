"""Cleaning jobs for the four raw exports.

Each ``clean_*`` function takes the raw frame (with ``_pos``) and returns a :class:`Cleaned`
holding the cleaned frame (``_pos`` kept for "first row" keys downstream) and the stage frames
that the audit counts. Steps per table:

* orders: missing-value policy; parse the five timestamps; first row per ``order_id``;
  lower-case and strip ``order_status``.
* customers: missing-value policy; first row per ``customer_id``; lower-case and strip city and
  state.
* products: missing-value policy; first row per ``product_id``.
* order lines: missing-value policy; exact repeats reduced to one; negative prices removed.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quitanda.functions.text import is_missing_text, lower_strip
from quitanda.functions.timestamps import parse_timestamp
from quitanda.operators.dedup import distinct_rows, keep_first
from quitanda.operators.missing import MissingPolicy, plan_missing_policy
from quitanda.sources.raw import ORDER_TIMESTAMPS, POS

# Name fragments that mark a numeric column as one that cannot be negative.
NON_NEGATIVE_NAME_PARTS = ("price", "amount", "quantity")


@dataclass
class Cleaned:
    table: str
    df: DataFrame
    policy: MissingPolicy
    stages: list[tuple[str, DataFrame]] = field(default_factory=list)
    #: The rows from which :func:`first_orders` or :func:`unique_lines` makes ``df``, unless ``df`` was read from a stored copy.
    repeated: DataFrame | None = None

    def data(self) -> DataFrame:
        """The cleaned rows without the position column."""
        return self.df.drop(POS)


def data_columns(df: DataFrame) -> list[str]:
    return [c for c in df.columns if c != POS]


def apply_missing_policy(
    raw: DataFrame, policy: MissingPolicy | None = None, median: str = "exact"
) -> tuple[DataFrame, MissingPolicy]:
    """Apply ``policy`` (planned here when not given) to the raw table's data columns."""
    policy = policy or plan_missing_policy(raw, data_columns(raw), median=median)
    return policy.apply(raw), policy


def clean_orders(raw: DataFrame, policy: MissingPolicy | None = None) -> Cleaned:
    filled, policy = apply_missing_policy(raw, policy)
    parsed = filled.withColumns({c: parse_timestamp(F.col(c)) for c in ORDER_TIMESTAMPS})
    first = keep_first(parsed, ["order_id"])
    out = first.withColumn("order_status", lower_strip(F.col("order_status")))
    return Cleaned("orders", out, policy, [("missing", filled), ("parse", parsed), ("dedup", first), ("text", out)], parsed)


def first_orders(parsed: DataFrame) -> DataFrame:
    """The first row per ``order_id`` with its status tidied; other columns may have been added or dropped before."""
    return keep_first(parsed, ["order_id"]).withColumn("order_status", lower_strip(F.col("order_status")))


def parse_failures(filled: DataFrame, columns=ORDER_TIMESTAMPS) -> DataFrame:
    """Per timestamp column: texts present after the missing-value policy that do not parse.

    A filled ``'Unknown'`` counts, as it does not name a date. One aggregation for all columns.
    """
    counts = filled.agg(
        *[F.count_if(F.col(c).isNotNull() & parse_timestamp(F.col(c)).isNull()).alias(f"f{i}") for i, c in enumerate(columns)]
    )
    entries = [F.struct(F.lit(c).alias("column_name"), F.col(f"f{i}").alias("unparsed")) for i, c in enumerate(columns)]
    return counts.select(F.inline(F.array(*entries)))


def unparsed_dates(raw: DataFrame, columns=ORDER_TIMESTAMPS) -> DataFrame:
    """Per column and text: rows whose text is not missing and does not parse as a timestamp."""
    cells = F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).alias("value")) for c in columns])
    failed = F.filter(cells, lambda x: ~is_missing_text(x.value) & parse_timestamp(x.value).isNull())
    return raw.select(F.inline(failed)).groupBy("column_name", "value").agg(F.count("*").alias("row_count"))


def clean_customers(raw: DataFrame, policy: MissingPolicy | None = None) -> Cleaned:
    filled, policy = apply_missing_policy(raw, policy)
    first = keep_first(filled, ["customer_id"])
    out = first.withColumns({c: lower_strip(F.col(c)) for c in ("customer_city", "customer_state")})
    return Cleaned("customers", out, policy, [("missing", filled), ("dedup", first), ("text", out)])


def clean_products(raw: DataFrame, policy: MissingPolicy | None = None) -> Cleaned:
    filled, policy = apply_missing_policy(raw, policy)
    out = keep_first(filled, ["product_id"])
    return Cleaned("products", out, policy, [("missing", filled), ("dedup", out)])


def non_negative_columns(df: DataFrame) -> list[str]:
    """Numeric columns whose lower-cased name contains price, amount or quantity."""
    return [
        f.name
        for f in df.schema.fields
        if f.name != POS
        and isinstance(f.dataType, T.NumericType)
        and any(part in f.name.lower() for part in NON_NEGATIVE_NAME_PARTS)
    ]


def drop_negative(df: DataFrame) -> DataFrame:
    """Remove rows negative in any :func:`non_negative_columns` column; nulls and zeros stay."""
    cond = F.lit(False)
    for c in non_negative_columns(df):
        cond = cond | F.coalesce(F.col(c) < 0, F.lit(False))
    return df.where(~cond)


def clean_order_items(raw: DataFrame, policy: MissingPolicy | None = None) -> Cleaned:
    filled, policy = apply_missing_policy(raw, policy)
    unique = _distinct_lines(filled)
    out = drop_negative(unique)
    return Cleaned("order_items", out, policy, [("missing", filled), ("dedup", unique), ("negative", out)], filled)


def _distinct_lines(filled: DataFrame) -> DataFrame:
    # Equal lines share their order, and lines dealt by order stay in place for the join with the orders.
    return distinct_rows(filled.repartition("order_id"))


def unique_lines(filled: DataFrame) -> DataFrame:
    """Lines without exact repeats and negative prices; columns that depend on the others may have been added before."""
    return drop_negative(_distinct_lines(filled))


CLEANERS = {
    "orders": clean_orders,
    "customers": clean_customers,
    "products": clean_products,
    "order_items": clean_order_items,
}


def outlier_report(items: DataFrame, columns: list[str] | None = None, k: int = 3) -> DataFrame:
    """Per numeric column: mean, sample σ, threshold mean + kσ and the count strictly above it.

    Nothing is removed. With fewer than two values σ and the threshold are null and the count 0.
    Two passes: one aggregate for all means and σ (a single row), one for all counts.
    """
    columns = columns or [
        f.name for f in items.schema.fields if f.name != POS and isinstance(f.dataType, T.NumericType)
    ]
    values = {c: F.col(c).cast("double") for c in columns}
    stats = items.agg(
        *[F.avg(values[c]).alias(f"m{i}") for i, c in enumerate(columns)],
        *[F.stddev_samp(values[c]).alias(f"s{i}") for i, c in enumerate(columns)],
    ).first()
    entries = []
    for i, c in enumerate(columns):
        mean, sd = stats[f"m{i}"], stats[f"s{i}"]
        threshold = None if mean is None or sd is None else mean + k * sd
        over = F.lit(0) if threshold is None else F.count_if(values[c] > F.lit(threshold))
        entries.append(
            F.struct(
                F.lit(c).alias("column_name"),
                F.lit(mean).cast("double").alias("mean"),
                F.lit(sd).cast("double").alias("stddev"),
                F.lit(threshold).cast("double").alias("threshold"),
                over.cast("long").alias("outlier_count"),
            )
        )
    return items.agg(F.array(*entries).alias("r")).select(F.inline("r"))
