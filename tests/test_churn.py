"""Churn prediction on made-up customers and on the given exports."""

import datetime as dt
import math
import random

from quitanda.plans import churn, jobs

SCHEMA = (
    "customer_id string, snapshot_date date, orders long, late_orders long, revenue decimal(20,2), "
    "days_since_last_order long, bought_again boolean"
)
MONTHS = [dt.date(2017, m, 1) for m in range(1, 10)]


def _snapshots(spark, flipped=()):
    """Customers who come back less often the longer they have been away; the last month's outcome is open."""
    rnd, rows = random.Random(11), []
    for month in MONTHS:
        for k in range(200):
            days = rnd.randint(0, 300)
            again = rnd.random() < 1 / (1 + math.exp(days / 40 - 3))
            outcome = None if month == MONTHS[-1] else again != (month in flipped)
            rows.append((f"c{k}", month, 1 + k % 3, k % 2, None, days, outcome))
    return spark.createDataFrame(rows, SCHEMA).fillna({"revenue": 10})


def test_held_out_customers_are_ranked_and_the_share_that_leaves_is_met(spark):
    rows = churn.churn_prediction(_snapshots(spark)).collect()
    assert len(rows) == 200 and {r.snapshot_date for r in rows} == {MONTHS[-1]}
    assert rows[0].held_out_auc > 0.8
    assert abs(rows[0].held_out_expected - rows[0].held_out_churned) < 0.1
    assert all(0 <= r.churn_probability <= 1 for r in rows)


def test_outcomes_still_open_at_the_held_out_month_do_not_reach_its_model(spark):
    figures = [churn.churn_prediction(_snapshots(spark, flipped)).first()[3:] for flipped in ((), MONTHS[5:7], MONTHS[:4])]
    assert figures[0] == figures[1] != figures[2]


def test_without_earlier_outcomes_nothing_is_predicted(spark):
    rows = churn.churn_prediction(_snapshots(spark).where("snapshot_date >= '2017-08-01'")).collect()
    assert len(rows) == 200 and all(r[2:] == (None,) * 4 for r in rows)
    assert churn.churn_prediction(_snapshots(spark).where("false")).collect() == []


def test_every_customer_known_at_the_newest_month_has_a_probability(spark, sf0001):
    rows = jobs.churn_prediction(spark, sf0001).collect()
    assert rows and len({r.customer_id for r in rows}) == len(rows)
    assert all(r.churn_probability is not None for r in rows)
    assert abs(rows[0].held_out_expected - rows[0].held_out_churned) < 0.2
