"""Estimates checked against exact answers computed by brute force from the same staged lines."""

import pytest
from pyspark.sql import functions as F

from quitanda.plans import jobs
from quitanda.plans.context import Lineage
from quitanda.plans.marts import with_purchase_month
from quitanda.operators.missing import plan_missing_policy


@pytest.fixture(scope="module")
def staged(spark, sf001):
    return with_purchase_month(Lineage(spark, sf001).stg_orders).cache()


def test_unique_customers_within_five_percent(spark, sf001, staged):
    exact = {(r.year, r.month): r.n for r in staged.groupBy("year", "month").agg(F.count_distinct("customer_key").alias("n")).collect()}
    got = jobs.approx_monthly_unique_customers(spark, sf001).collect()
    assert {(r.year, r.month) for r in got} == set(exact)
    for r in got:
        assert abs(r.unique_customers_estimate - exact[(r.year, r.month)]) <= 0.05 * exact[(r.year, r.month)]


def test_delivery_day_quantiles_within_one_percent_of_rank(spark, sf001, staged):
    values = {}
    for r in staged.where("delivery_days IS NOT NULL").select("year", "month", "delivery_days").collect():
        values.setdefault((r.year, r.month), []).append(r.delivery_days)
    for r in jobs.approx_delivery_days_quantiles(spark, sf001).collect():
        v = values[(r.year, r.month)]
        assert r.lines == len(v) and r.p50 <= r.p90 <= r.p99
        for q, p in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            # Rank guarantee: the value occupies some rank within 1% of q·n (ties make the ranks a range).
            assert p in v
            below, upto = sum(1 for x in v if x < p), sum(1 for x in v if x <= p)
            assert below <= q * len(v) + 0.01 * len(v) and upto >= q * len(v) - 0.01 * len(v)


def test_heavy_sellers_bounds(spark, sf001, staged):
    counts = {r.seller_id: r.n for r in staged.groupBy("seller_id").agg(F.count("*").alias("n")).collect()}
    n = sum(counts.values())
    got = {r.seller_id: r.lines_estimate for r in jobs.approx_heavy_sellers(spark, sf001).collect()}
    assert {s for s, c in counts.items() if c >= 0.01 * n} <= set(got)
    assert all(counts[s] >= 0.009 * n and abs(got[s] - counts[s]) <= 0.001 * n for s in got)


def test_approx_median_fill_within_rank_error(spark, sf001):
    lin = Lineage(spark, sf001)
    got = {(r.table_name, r.column_name): r.fill_value for r in jobs.approx_median_fill(spark, sf001).collect()}
    exact = {(r.table_name, r.column_name) for r in jobs.missing_value_policy(spark, sf001).collect() if r.action == "fill_median"}
    assert set(got) == exact
    for (table, column), value in got.items():
        raw = lin.raw(table.removeprefix("raw_"))
        policy = plan_missing_policy(raw, [c for c in raw.columns if c != "_pos"])
        dropped = [d.column for d in policy.decisions if d.action == "drop" and d.ordinal < next(x.ordinal for x in policy.decisions if x.column == column)]
        kept = raw
        for c in dropped:
            kept = kept.where(F.col(c).isNotNull() & ~F.col(c).cast("string").isin("", "NA", "N/A", "n/a", "NULL", "null", "NaN", "nan", "None"))
        vals = [r[0] for r in kept.where(F.col(column).isNotNull() & ~F.isnan(F.col(column))).select(column).collect()]
        assert value in vals
        assert abs(sum(1 for x in vals if x <= value) - len(vals) / 2) <= 0.01 * len(vals)
