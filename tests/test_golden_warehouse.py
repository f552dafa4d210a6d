"""A tiny marketplace written here, run through the whole build, against values derived by hand."""

import os
from decimal import Decimal

import pytest

from quitanda.plans import jobs
from quitanda.sources.raw import CUSTOMERS_SCHEMA, ORDER_ITEMS_SCHEMA, ORDERS_SCHEMA, PRODUCTS_SCHEMA

D = Decimal


@pytest.fixture(scope="module")
def golden_dir(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("golden"))
    customers = [("c1", 1001, "sao paulo", "sp"), ("c2", 1002, "mogi-guacu", "mg"), ("c3", 1003, "santa barbara d'oeste", "ba")]
    products = [
        ("p1", "bed_bath", 10.0, 100.0, 1.0, 499.0, 9.0, 10.0, 11.0),
        ("p2", "toys", 10.0, 100.0, 1.0, 500.0, 10.0, 10.0, 10.0),
        ("p3", "furniture", 10.0, 100.0, 1.0, 10000.0, 10.0, 20.0, 50.0),
    ]
    orders = [
        ("o1", "c1", "delivered", "2018-01-01 23:00:00", "2018-01-02 00:00:18", "2018-01-02 12:00:00", "2018-01-03 01:00:00", "2018-01-10 00:00:00"),
        ("o2", "c1", "delivered", "2018-03-05 10:00:00", "2018-03-05 10:30:00", "2018-03-06 10:00:00", "2018-03-15 09:00:00", "2018-03-15 00:00:00"),
        ("o3", "c2", "delivered", "2018-03-10 00:00:00", "2018-03-10 00:00:00", "2018-03-11 00:00:00", "2018-03-14 00:00:00", "2018-03-14 00:00:00"),
        ("o4", "c3", "canceled", "2018-03-11 00:00:00", None, None, None, "2018-03-20 00:00:00"),
        ("o5", "c2", "delivered", "2019-01-01 00:00:00", None, None, None, "2019-01-10 00:00:00"),
    ]
    items = [
        ("o1", 1, "p1", "s1", "2018-01-05 00:00:00", 10.00, 1.00),
        ("o1", 2, "p1", "s1", "2018-01-05 00:00:00", 10.01, 1.00),
        ("o2", 1, "p2", "s1", "2018-03-08 00:00:00", 30.00, 5.00),
        ("o3", 1, "p1", "s2", "2018-03-12 00:00:00", 20.00, 2.00),
        ("o3", 2, "p9", "s2", "2018-03-12 00:00:00", 5.00, 1.00),
        ("o4", 1, "p3", "s2", "2018-03-13 00:00:00", 99.00, 9.00),
        ("o5", 1, "p1", "s1", "2019-01-03 00:00:00", 5.00, 1.00),
        ("o9", 1, "p1", "s1", "2018-05-01 00:00:00", 5.00, 1.00),
    ]
    for name, rows, schema in (
        ("raw_customers", customers, CUSTOMERS_SCHEMA),
        ("raw_products", products, PRODUCTS_SCHEMA),
        ("raw_orders", orders, ORDERS_SCHEMA),
        ("raw_order_items", items, ORDER_ITEMS_SCHEMA),
    ):
        spark.createDataFrame(rows, schema).coalesce(1).write.parquet(os.path.join(folder, f"{name}.parquet"))
    return folder


def test_unresolved_keys(spark, golden_dir):
    r = jobs.unresolved_key_audit(spark, golden_dir).first()
    assert (r.lines, r.missing_customer_key, r.missing_product_key, r.missing_date_key, r.dropped_lines) == (8, 1, 1, 2, 3)
    assert jobs.load_fact_orders(spark, golden_dir).count() == 5
    assert jobs.stg_orders(spark, golden_dir).count() == 4


def test_staging(spark, golden_dir):
    cust = {r.customer_id: r for r in jobs.stg_customers(spark, golden_dir).collect()}
    assert (cust["c2"].customer_city, cust["c2"].is_sao_paulo, cust["c2"].is_top_3_state) == ("Mogi-Guacu", False, True)
    assert cust["c3"].customer_city == "Santa Barbara D'Oeste" and not cust["c3"].is_top_3_state
    prod = {r.product_id: r for r in jobs.stg_products(spark, golden_dir).collect()}
    assert (prod["p1"].product_category_clean, prod["p1"].weight_category, prod["p1"].size_category) == ("Bed Bath", "Light", "Small")
    assert (prod["p3"].weight_category, prod["p3"].size_category) == ("Very Heavy", "Large")
    lines = {(r.order_id, r.order_item_id): r for r in jobs.stg_orders(spark, golden_dir).collect()}
    o1 = lines[("o1", 1)]
    assert (o1.delivery_days, o1.delivery_status, o1.approval_hours) == (1, "On Time", D("1.01"))
    o2 = lines[("o2", 1)]
    assert (o2.delivery_days, o2.delivery_status, o2.approval_hours) == (9, "Late", D("0.50"))


def test_customer_metrics(spark, golden_dir):
    rows = {r.customer_id: r for r in jobs.fct_customer_metrics(spark, golden_dir).collect()}
    assert set(rows) == {"c1", "c2"}
    c1 = rows["c1"]
    assert (c1.total_orders, c1.total_items_purchased, c1.total_revenue, c1.total_amount_with_freight) == (2, 3, D("50.01"), D("57.01"))
    assert (c1.avg_order_value, c1.avg_total_with_freight, c1.total_freight_paid, c1.avg_freight_per_order) == (
        D("16.67"), D("19.00"), D("7.00"), D("2.33")
    )
    assert (c1.avg_delivery_days, c1.on_time_deliveries, c1.late_deliveries, c1.customer_lifetime_days) == (D("3.7"), 2, 1, 62)
    assert (c1.customer_segment, c1.on_time_pct) == ("Occasional", D("100.0"))
    c2 = rows["c2"]
    assert (c2.total_orders, c2.total_revenue, c2.customer_segment, c2.customer_lifetime_days) == (1, D("20.00"), "One-time", 0)


def test_product_performance(spark, golden_dir):
    rows = {r.product_id: r for r in jobs.fct_product_performance(spark, golden_dir).collect()}
    p1 = rows["p1"]
    assert (p1.times_ordered, p1.total_units_sold, p1.total_revenue, p1.avg_price) == (2, 4, D("40.01"), D("13.34"))
    assert (p1.min_price, p1.max_price, p1.avg_delivery_days, p1.performance_category) == (D("10.00"), D("20.00"), D("2.0"), "Slow Moving")
    p3 = rows["p3"]
    assert (p3.times_ordered, p3.total_units_sold, p3.total_revenue, p3.avg_price, p3.performance_category) == (
        0, 0, D("0.00"), None, "Never Sold"
    )


def test_monthly_revenue(spark, golden_dir):
    rows = jobs.fct_monthly_revenue(spark, golden_dir).orderBy("year", "month").collect()
    jan, mar = rows
    assert (jan.total_orders, jan.total_items, jan.total_revenue, jan.avg_order_value, jan.on_time_pct) == (1, 2, D("20.01"), D("10.01"), D("200.0"))
    assert jan.prev_month_revenue is None and jan.revenue_growth_pct is None
    assert (mar.total_orders, mar.unique_customers, mar.total_revenue, mar.avg_delivery_days) == (2, 2, D("50.00"), D("6.5"))
    assert (mar.on_time_count, mar.late_count, mar.on_time_pct) == (1, 1, D("50.0"))
    assert (mar.prev_month_revenue, mar.revenue_growth_pct) == (D("20.01"), D("149.9"))


def test_weekend_split_of_calendar(spark):
    from quitanda.plans.warehouse import build_dim_date

    cal = build_dim_date(spark)
    assert cal.count() == 1096
    assert cal.where("is_weekend").count() == 314
    first = cal.where("date = date'2016-01-03'").first()
    assert (first.week_of_year, first.day_of_week, first.day_name, first.month_name) == (53, 7, "Sunday", "January")
