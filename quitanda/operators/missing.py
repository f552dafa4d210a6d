"""The sequential missing-value policy.

Columns are visited in table order. At each column with ``m > 0`` missing values among the ``n``
rows still kept, the rows are dropped when ``100·m < threshold·n``; otherwise text is filled with
``'Unknown'`` and numbers with the median of the kept non-missing values. Drops change the counts
and medians of later columns, so the decisions are sequential.

Spark plan: one aggregation counts rows per *missing pattern* (a bit per column). The decisions
are replayed on that small table, so the whole walk costs a single scan. k columns have at most
2**k patterns, so this is meant for tables of a few dozen columns at most. Medians take a few passes
per filled column over the rows alive at that column's turn (see :mod:`quitanda.operators.quantiles`).
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quitanda.functions.text import MISSING_TOKENS
from quitanda.operators.quantiles import exact_median

MOST_COLUMNS = 62
UNKNOWN = "Unknown"


def _quoted(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def missing_sql(name: str, dtype: T.DataType) -> str:
    """SQL test that a column is missing: null, a missing-value token for text, or NaN for floats."""
    c = _quoted(name)
    if isinstance(dtype, T.StringType):
        tokens = ", ".join("'" + t.replace("'", "''") + "'" for t in MISSING_TOKENS)
        return f"({c} IS NULL OR {c} IN ({tokens}))"
    if isinstance(dtype, (T.DoubleType, T.FloatType)):
        return f"({c} IS NULL OR isnan({c}))"
    return f"({c} IS NULL)"


def column_types(df: DataFrame) -> dict[str, T.DataType]:
    """Column types of ``df``, fetched once."""
    return {f.name: f.dataType for f in df.schema.fields}


def missing_expr(df: DataFrame, name: str, types: dict[str, T.DataType] | None = None) -> Column:
    """Missing test of one column as a never-null boolean column."""
    types = types or column_types(df)
    return F.expr(missing_sql(name, types[name]))


def missing_cells(df: DataFrame, columns: list[str]) -> Column:
    """Aggregate: missing cells over ``columns``."""
    types = column_types(df)
    return F.expr(" + ".join(f"count_if({missing_sql(c, types[c])})" for c in columns) or "0").cast("long")


def is_numeric(df: DataFrame, name: str) -> bool:
    return isinstance(df.schema[name].dataType, T.NumericType)


@dataclass
class ColumnDecision:
    column: str
    ordinal: int
    rows_at_turn: int
    missing_at_turn: int
    action: str
    fill_value: float | None = None


@dataclass
class MissingPolicy:
    """Decisions for every column, and the transformation that carries them out."""

    decisions: list[ColumnDecision] = field(default_factory=list)
    rows_after: int = 0

    def apply(self, df: DataFrame, integer_rounding: str = "half_even") -> DataFrame:
        """Drop and fill as decided; columns keep their types and order.

        A median filled into an integer column is rounded to the nearest integer, ties to even.
        """
        types = column_types(df)
        drop = [d.column for d in self.decisions if d.action == "drop"]
        out = df
        if drop:
            out = out.where(F.expr("NOT (" + " OR ".join(missing_sql(c, types[c]) for c in drop) + ")"))
        fills = {d.column: d for d in self.decisions if d.action in ("fill_unknown", "fill_median")}
        cols = []
        for name in df.columns:
            d = fills.get(name)
            if d is None:
                cols.append(F.col(name))
                continue
            miss = F.expr(missing_sql(name, types[name]))
            dtype = types[name]
            if d.action == "fill_unknown":
                value = F.lit(UNKNOWN)
            elif d.fill_value is None:
                value = F.lit(None)
            elif isinstance(dtype, T.IntegralType):
                value = F.bround(F.lit(d.fill_value), 0) if integer_rounding == "half_even" else F.lit(d.fill_value)
            else:
                value = F.lit(d.fill_value)
            cols.append(F.when(miss, value.cast(dtype)).otherwise(F.col(name)).alias(name))
        return out.select(*cols)

    def rows(self) -> list[tuple]:
        return [
            (d.column, d.ordinal, d.rows_at_turn, d.missing_at_turn, d.action, d.fill_value) for d in self.decisions
        ]


def plan_missing_policy(
    df: DataFrame,
    columns: list[str] | None = None,
    threshold_pct: int = 5,
    median: str = "exact",
) -> MissingPolicy:
    """Decide the policy for ``columns`` (default: all) of ``df``, in order.

    ``median`` is ``'exact'`` or ``'approx'`` (``percentile_approx``, within 0.01% rank error).
    """
    return plan_missing_policies({"": (df, columns)}, threshold_pct, median)[""]


def plan_missing_policies(
    frames: dict[str, tuple[DataFrame, list[str] | None]],
    threshold_pct: int = 5,
    median: str = "exact",
) -> dict[str, MissingPolicy]:
    """Decide the policy of several tables; their missing-pattern counts come from one Spark job."""
    cols = {name: list(c or df.columns) for name, (df, c) in frames.items()}
    patterns = _pattern_counts({name: (df, cols[name]) for name, (df, _) in frames.items()})
    out = {}
    for name, (df, _) in frames.items():
        out[name] = _plan_one(df, cols[name], patterns[name], threshold_pct, median)
    return out


def _mask(df: DataFrame, columns: list[str]) -> Column:
    types = column_types(df)
    return F.expr(
        " + ".join(f"IF({missing_sql(c, types[c])}, {1 << i}, 0)" for i, c in enumerate(columns)) + " + CAST(0 AS BIGINT)"
    )


def _pattern_counts(frames: dict[str, tuple[DataFrame, list[str]]]) -> dict[str, list[tuple[int, int]]]:
    """Rows per missing pattern for every table."""
    found: dict[str, list[tuple[int, int]]] = {name: [] for name in frames}
    stacked = None
    for name, (df, columns) in frames.items():
        if len(columns) > MOST_COLUMNS:
            raise ValueError(f"{name}: the policy takes at most {MOST_COLUMNS} columns, not {len(columns)}")
        part = df.groupBy(_mask(df, columns).alias("mask")).count().select(F.lit(name).alias("table"), "mask", "count")
        stacked = part if stacked is None else stacked.unionByName(part)
    for r in stacked.collect() if stacked is not None else []:
        found[r["table"]].append((r["mask"], r["count"]))
    return found


def _plan_one(df, columns, patterns, threshold_pct, median) -> MissingPolicy:
    types = column_types(df)
    miss = {c: F.expr(missing_sql(c, types[c])) for c in columns}
    steps = _replay(columns, patterns, threshold_pct)
    decisions: list[ColumnDecision] = []
    dropped: list[str] = []
    rows_after = None
    for i, (name, n, m, action) in enumerate(steps, start=1):
        if action == "fill":
            action = "fill_median" if isinstance(types[name], T.NumericType) else "fill_unknown"
        d = ColumnDecision(name, i, n, m, action)
        if action == "fill_median":
            alive = F.lit(True)
            for c in dropped:
                alive = alive & ~miss[c]
            values = df.where(alive & ~miss[name]).select(F.col(name).cast("double").alias("v"))
            d.fill_value = _median(values, n - m, median)
        if action == "drop":
            dropped.append(name)
        decisions.append(d)
        rows_after = n - m if action == "drop" else n
    policy = MissingPolicy(decisions, rows_after if rows_after is not None else 0)
    return policy


def _median(values: DataFrame, n: int, how: str) -> float | None:
    if n == 0:
        return None
    if how == "approx":
        return values.agg(F.percentile_approx("v", 0.5, 10_000)).first()[0]
    return exact_median(values, "v", n)


def _decide(n: int, m: int, threshold_pct: int) -> str:
    if m == 0:
        return "none"
    return "drop" if 100 * m < threshold_pct * n else "fill"


def _replay(columns, patterns, threshold_pct):
    alive = list(patterns)
    steps = []
    for i, c in enumerate(columns):
        bit = 1 << i
        n = sum(cnt for _, cnt in alive)
        m = sum(cnt for msk, cnt in alive if msk & bit)
        action = _decide(n, m, threshold_pct)
        steps.append((c, n, m, action))
        if action == "drop":
            alive = [(msk, cnt) for msk, cnt in alive if not msk & bit]
    return steps
