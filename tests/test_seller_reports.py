"""Wrong prices and revised statuses on made-up rows, and late deliveries split by cause."""

from decimal import Decimal

from quitanda.plans import jobs, reports


def test_mispriced_lines_on_the_borders(spark):
    prices = {
        1: ["10.00", "10.00", "10.00", "100.00", "100.01", "1.00", "0.99"],  # ten times and a tenth are no errors
        2: ["1.00", "2.01", "4.00", "20.05", "40.00", "0.00"],  # the median lies between 2.01 and 4.00
        3: ["5.00", "500.00"],  # too few lines to tell
        4: ["7.00"] * 5,
    }
    rows = [(p, Decimal(x)) for p, xs in prices.items() for x in xs]
    rows = [(i, f"o{i}", p, "s", x) for i, (p, x) in enumerate(rows)]
    fact = spark.createDataFrame(rows, "order_key long, order_id string, product_key long, seller_id string, price decimal(10,2)")
    products = spark.createDataFrame([(p, f"p{p}") for p in prices], "product_key long, product_id string")
    got = {(r.product_id, str(r.price), str(r.usual_price)) for r in reports.mispriced_lines(fact, products).collect()}
    assert got == {("p1", "100.01", "10.000"), ("p1", "0.99", "10.000"), ("p2", "40.00", "3.005"), ("p2", "0.00", "3.005")}


def test_causes_add_up_to_late_lines(spark, sf0001):
    late = {r.seller_id: (r.lines, r.late_lines) for r in jobs.seller_performance(spark, sf0001).collect()}
    causes = jobs.late_delivery_causes(spark, sf0001).collect()
    assert late == {r.seller_id: (r.lines, r.late_by_seller + r.late_by_carrier + r.late_unexplained) for r in causes}


def test_latest_status_decides_unless_it_is_missing(spark):
    records = [("a", "shipped"), ("b", "shipped"), ("c", "shipped"), ("a", "Canceled "), ("b", " SHIPPED"), ("c", "delivered"), ("c", "NA"), ("c", None)]
    raw = spark.createDataFrame([(o, s, i) for i, (o, s) in enumerate(records)], "order_id string, order_status string, _pos long")
    fact = spark.createDataFrame([("a", Decimal("2.50")), ("a", Decimal("1.25"))], "order_id string, price decimal(10,2)")
    got = {tuple(r) for r in reports.order_status_revisions(raw, raw.where("_pos < 3"), fact).collect()}
    assert got == {("a", "shipped", "canceled", 2, Decimal("3.75")), ("c", "shipped", "delivered", 0, Decimal("0.00"))}
