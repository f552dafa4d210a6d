"""Unit tests of the building blocks on small frames built here, odd rows included."""

import random
import statistics

import pytest
from pyspark.sql import functions as F

from quitanda.functions.numeric import performance_tier, weight_class
from quitanda.functions.text import lower_strip, title_case
from quitanda.functions.timestamps import elapsed_days, elapsed_hours, parse_timestamp
from quitanda.operators.dedup import distinct_rows, keep_first
from quitanda.operators.keys import dense_keys
from quitanda.operators.missing import plan_missing_policy
from quitanda.operators.profiling import surplus_rows
from quitanda.operators.quantiles import exact_median, order_statistics
from quitanda.plans.cleaning import drop_negative, outlier_report


def test_policy_is_sequential(spark):
    # Row 1 misses a, row 2 misses b: dropping row 1 (1 of 21) leaves b exactly 5% missing, so it is filled.
    rows = [(None if i == 1 else float(i), None if i == 2 else float(i)) for i in range(1, 22)]
    df = spark.createDataFrame(rows, "a double, b double")
    policy = plan_missing_policy(df)
    a, b = policy.decisions
    assert (a.action, a.rows_at_turn, a.missing_at_turn) == ("drop", 21, 1)
    assert (b.action, b.rows_at_turn, b.missing_at_turn, b.fill_value) == ("fill_median", 20, 1, 12.0)
    out = policy.apply(df).collect()
    assert len(out) == 20 and sorted(r.b for r in out)[0] == 3.0 and 12.0 in [r.b for r in out]


def test_policy_median_interpolates_and_tokens_are_missing(spark):
    df = spark.createDataFrame([(1.0, "x"), (2.0, "NA"), (3.0, "y"), (10.0, ""), (None, "z")], "v double, t string")
    policy = plan_missing_policy(df)
    v, t = policy.decisions
    assert (v.action, v.fill_value) == ("fill_median", 2.5)
    assert (t.action, t.missing_at_turn) == ("fill_unknown", 2)
    got = sorted((r.v, r.t) for r in policy.apply(df).collect())
    assert got == [(1.0, "x"), (2.0, "Unknown"), (2.5, "z"), (3.0, "y"), (10.0, "Unknown")]


def test_policy_integer_median_rounds_half_to_even(spark):
    df = spark.createDataFrame([(1,), (2,), (None,), (4,)], "z int")
    out = sorted(r.z for r in plan_missing_policy(df).apply(df).collect())
    assert out == [1, 2, 2, 4]


def test_exact_median_by_buckets_matches_statistics(spark):
    random.seed(7)
    values = [random.randint(-5000, 5000) / 7 for _ in range(5001)] + [0.5] * 40
    df = spark.createDataFrame([(v,) for v in values], "v double")
    got = exact_median(df, "v", len(values), buckets=16)
    assert got == pytest.approx(statistics.median(values), abs=1e-12)
    ranks = order_statistics(df, "v", [0, 17, len(values) - 1], len(values), buckets=16)
    srt = sorted(values)
    assert ranks == {0: srt[0], 17: srt[17], len(values) - 1: srt[-1]}


def test_keep_first_and_distinct_rows_follow_position(spark):
    df = spark.createDataFrame(
        [("a", "x", 5), ("a", "y", 2), ("b", None, 9), ("b", None, 3), ("c", "z", 1), ("c", "z", 0)], "k string, v string, _pos long"
    )
    first = sorted(tuple(r) for r in keep_first(df, ["k"]).collect())
    assert first == [("a", "y", 2), ("b", None, 3), ("c", "z", 0)]
    uniq = sorted(tuple(r) for r in distinct_rows(df).collect())
    assert uniq == [("a", "x", 5), ("a", "y", 2), ("b", None, 3), ("c", "z", 0)]


@pytest.mark.parametrize("parts", [1, 3, 17])
def test_dense_keys_are_one_to_n_in_position_order(spark, parts):
    positions = random.Random(3).sample(range(10**6), 3000)
    df = spark.createDataFrame([(p,) for p in positions], "_pos long").repartition(parts)
    out = sorted((r._pos, r.k) for r in dense_keys(df, "k", block_bits=6).collect())
    assert [k for _, k in out] == list(range(1, 3001))


def test_text_functions(spark):
    df = spark.createDataFrame(
        [("santa barbara d'oeste",), ("MOGI-AÇU",), ("  são paulo\t",), (None,), ("",)], "s string"
    )
    rows = df.select(title_case(F.col("s")).alias("t"), lower_strip(F.col("s")).alias("l")).collect()
    assert [r.t for r in rows] == ["Santa Barbara D'Oeste", "Mogi-Açu", "  São Paulo\t", None, ""]
    assert [r.l for r in rows] == ["santa barbara d'oeste", "mogi-açu", "são paulo", None, ""]


def test_timestamp_functions(spark):
    df = spark.createDataFrame(
        [("2018-01-01 23:00:00", "2018-01-03 01:00:00"), ("Unknown", None), ("2018-02-30 00:00:00", None),
         ("2018-01-01T10:00:00", None), ("2017-10-15 00:30:00", "2017-10-16 01:00:00")],
        "a string, b string",
    )
    p = df.select(parse_timestamp(F.col("a")).alias("a"), parse_timestamp(F.col("b")).alias("b"))
    rows = p.select(elapsed_days(F.col("a"), F.col("b")).alias("d"), elapsed_hours(F.col("a"), F.col("b")).alias("h")).collect()
    assert rows[0].d == 1 and rows[1].d is None and rows[2].d is None and rows[3].d is None
    # Across a daylight-saving change of the session zone the difference stays exact.
    assert str(rows[4].h) == "24.50"


def test_classes(spark):
    df = spark.createDataFrame([(1999,), (2000,), (9999,), (None,)], "g int")
    assert [r.c for r in df.select(weight_class(F.col("g")).alias("c")).collect()] == ["Medium", "Heavy", "Heavy", "Very Heavy"]
    t = spark.createDataFrame([(x,) for x in (0, 9, 10, 49, 50, 99, 100)], "t long")
    assert [r.c for r in t.select(performance_tier(F.col("t")).alias("c")).collect()] == [
        "Never Sold", "Slow Moving", "Regular", "Regular", "Popular", "Popular", "Best Seller"
    ]


def test_negative_rule_and_outliers(spark):
    df = spark.createDataFrame([(-1.0, 1.0), (0.0, 1.0), (5.0, -1.0), (None, 2.0)], "price double, freight_value double")
    assert sorted(drop_negative(df).collect(), key=repr) == sorted(df.collect()[1:], key=repr)
    twenty = [(0.0,)] * 20
    assert outlier_report(spark.createDataFrame(twenty + [(100.0,)], "v double")).first().outlier_count == 1
    assert outlier_report(spark.createDataFrame(twenty + [(-100.0,)], "v double")).first().outlier_count == 0
    single = outlier_report(spark.createDataFrame([(3.0,)], "v double")).first()
    assert single.outlier_count == 0 and single.threshold is None


def test_surplus_rows_treat_nulls_as_equal(spark):
    df = spark.createDataFrame([(1,), (1,), (1,), (None,), (None,)], "k int")
    assert surplus_rows(df).first().surplus == 3


def test_parse_failures_per_column(spark):
    from quitanda.plans.cleaning import parse_failures

    df = spark.createDataFrame(
        [("2018-01-01 00:00:00", "Unknown"), ("n/a", "2018-02-30 10:00:00"), (None, "2018-03-01 10:00:00")], "a string, b string"
    )
    got = {r.column_name: r.unparsed for r in parse_failures(df, ("a", "b")).collect()}
    assert got == {"a": 1, "b": 2}


def test_rows_are_not_moved_for_keys_that_nobody_reads(spark):
    rows = dense_keys(spark.range(100).withColumnRenamed("id", "_pos"), "k")
    assert "Exchange" in rows._jdf.queryExecution().executedPlan().toString()
    assert "Exchange" not in rows.select("_pos")._jdf.queryExecution().executedPlan().toString()


def test_numbered_rows_stay_where_they_are(spark):
    # Places with gaps, over several blocks and files, in random order.
    places = random.Random(3).sample(range(200_000), 5000) + [(3 << 40) + i * i for i in range(300)]
    df = spark.createDataFrame([(p,) for p in places], "_pos long").repartition(7).withColumn("task", F.spark_partition_id())
    rows = dense_keys(df, "k", start=5).withColumn("now", F.spark_partition_id()).collect()
    assert [r._pos for r in sorted(rows, key=lambda r: r.k)] == sorted(places)
    assert sorted(r.k for r in rows) == list(range(5, 5 + len(places)))
    assert all(r.task == r.now for r in rows)
