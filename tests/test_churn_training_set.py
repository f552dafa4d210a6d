"""Monthly snapshots of customers against a plain loop over made-up order lines."""

import datetime as dt
import random
from decimal import Decimal

import pytest

from quitanda.plans.customers import churn_training_set

FIRST = dt.datetime(2017, 1, 1)


def _lines():
    rnd, lines = random.Random(8), []
    for order in range(120):
        bought = FIRST + dt.timedelta(hours=rnd.randint(0, 24 * 330))
        delivered = None if order % 11 == 0 else bought + dt.timedelta(hours=rnd.randint(-5, 24 * 50))
        for _ in range(1 + order % 3):
            status = "Late" if order % 4 == 0 else "On Time"
            lines.append((rnd.randint(1, 25) if order % 3 == 0 else order % 25 + 1, f"o{order}", bought, delivered, Decimal(rnd.randint(1, 900)) / 10, status))
    whole = {}  # all lines of an order are of one customer
    return [(whole.setdefault(line[1], line[0]), *line[1:]) for line in lines]


def _by_hand(lines, with_open):
    newest, rows = max(line[2] for line in lines), {}
    for month in (dt.datetime(2017 + m // 12, m % 12 + 1, 1) for m in range(24)):
        judged = month <= newest - dt.timedelta(days=90)
        if not judged and not (with_open and month <= newest):
            continue
        for customer in {line[0] for line in lines}:
            own = [line for line in lines if line[0] == customer]
            known = [line for line in own if line[2] < month and line[3] and line[3] < month]
            if known:
                again = any(month <= line[2] < month + dt.timedelta(days=90) for line in own)
                rows[f"c{customer}", month.date()] = (
                    len({line[1] for line in known}),
                    len({line[1] for line in known if line[5] == "Late"}),
                    sum(line[4] for line in known),
                    (month - max(line[2] for line in known)).days,
                    again if judged else None,
                )
    return rows


@pytest.mark.parametrize("with_open", [False, True])
def test_snapshots_equal_a_plain_loop(spark, with_open):
    lines = _lines()
    orders = spark.createDataFrame(
        lines,
        "customer_key long, order_id string, order_purchase_timestamp timestamp_ntz, order_delivered_customer_date timestamp_ntz, "
        "price decimal(10,2), delivery_status string",
    )
    customers = spark.createDataFrame([(k, f"c{k}") for k in range(1, 26)], "customer_key long, customer_id string")
    got = churn_training_set(orders, customers, with_open=with_open).collect()
    want = _by_hand(lines, with_open)
    assert len(got) == len(want) > 50
    assert {(r.customer_id, r.snapshot_date): tuple(r)[2:] for r in got} == want
