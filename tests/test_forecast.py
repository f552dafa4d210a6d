"""The demand forecast on made-up sales and on the given exports."""

import datetime as dt
import random

from quitanda.plans import forecast, jobs


def _by_hand(series, a, b, held_out):
    level, trend, errors = series[0], 0.0, []
    for y in series:
        expected = max(level + forecast.DAMPING * trend, 0.0)
        errors.append(abs(y - expected))
        new = expected + a * (y - expected)
        trend = forecast.DAMPING * trend + b * (new - level - forecast.DAMPING * trend)
        level = new
    return level, trend, sum(errors[:-held_out]), sum(errors[-held_out:])


def test_forecast_equals_a_plain_loop(spark):
    rnd = random.Random(3)
    sales = {c: [float(rnd.randint(20, 60) + 2 * m) for m in range(24)] for c in "abc"}
    rows = [(c, dt.date(2016, 3, 1), s) for c, s in sales.items()] + [("new", dt.date(2018, 2, 1), [5.0])]
    table = spark.createDataFrame(rows, "category string, first_month date, series array<double>")
    got = {(r.category, r.month): r for r in forecast.demand_forecast(table, months=2).collect()}
    assert len(got) == 8
    tries = [(a, b) for a in forecast.LEVEL_WEIGHTS for b in forecast.TREND_WEIGHTS]
    best = min(tries, key=lambda w: (sum(_by_hand(s, *w, 6)[2] / sum(s) for s in sales.values()), w))
    for c, s in sales.items():
        level, trend, _, judged = _by_hand(s, *best, 6)
        first, second = got[c, dt.date(2018, 3, 1)], got[c, dt.date(2018, 4, 1)]
        assert abs(first.expected_lines - (level + 0.8 * trend)) < 0.06
        assert abs(second.expected_lines - (level + (0.8 + 0.64) * trend)) < 0.06
        assert abs(first.mean_error - judged / 6) < 0.006
        assert abs(first.last_month_error - _by_hand(s, 1.0, 0.0, 6)[3] / 6) < 0.006
    assert got["new", dt.date(2018, 3, 1)][2:] == (5.0, None, None)


def test_months_without_sales_count_as_zero_and_the_last_part_month_is_left_out(spark):
    key = lambda y, m, d: (dt.date(y, m, d) - dt.date(2016, 1, 1)).days + 1
    lines = [(1, key(2017, 1, 5)), (1, key(2017, 1, 9)), (2, key(2017, 4, 30)), (1, key(2017, 5, 30))]
    orders = spark.createDataFrame(lines, "product_key long, order_date_key int")
    products = spark.createDataFrame([(1, "Toys"), (2, "Toys")], "product_key long, product_category_clean string")
    assert [tuple(r) for r in forecast.monthly_lines(orders, products).collect()] == [("Toys", dt.date(2017, 1, 1), [2.0, 0.0, 0.0, 1.0])]
    whole = orders.union(spark.createDataFrame([(2, key(2017, 5, 31))], orders.schema))
    assert forecast.monthly_lines(whole, products).first().series == [2.0, 0.0, 0.0, 1.0, 2.0]


def test_forecast_beats_the_last_month(spark, sf001):
    rows = jobs.category_demand_forecast(spark, sf001).where("mean_error IS NOT NULL").collect()
    assert rows and sum(r.mean_error for r in rows) < sum(r.last_month_error for r in rows)
