"""Lazy lineage from the four raw exports to the marts.

:class:`Lineage` builds each stage on first use and keeps the frame, so a job that needs several
stages plans the shared upstream once (and runs the small driver-side decisions of the
missing-value policy once). Nothing is computed until a stage is asked for.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable
from functools import cached_property

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quitanda.functions.timestamps import CALENDAR_END, CALENDAR_START
from quitanda.operators.missing import plan_missing_policies
from quitanda.plans import cleaning, marts, staging, warehouse
from quitanda.sources.raw import POS, read_raw
from quitanda.sources.tables import stored_copy


class Lineage:
    """Every stage of the nightly build over one folder of raw exports."""

    def __init__(
        self,
        spark: SparkSession,
        raw_dir: str,
        as_of: dt.datetime | None = None,
        calendar: tuple[dt.date, dt.date] = (CALENDAR_START, CALENDAR_END),
        read: Callable[[SparkSession, str, str], DataFrame] = read_raw,
    ):
        """``read`` gives each raw export with its ``_pos``, from Parquet by default."""
        self.spark = spark
        self.raw_dir = raw_dir
        self.as_of_value = as_of or dt.datetime.now().replace(microsecond=0)
        self.calendar = calendar
        self.read = read

    @property
    def as_of(self) -> Column:
        return F.lit(self.as_of_value).cast("timestamp")

    # raw exports -------------------------------------------------------------------------
    def raw(self, table: str) -> DataFrame:
        return self._raw[table]

    @cached_property
    def _raw(self) -> dict[str, DataFrame]:
        return {t: self.read(self.spark, self.raw_dir, t) for t in cleaning.CLEANERS}

    # cleaning ----------------------------------------------------------------------------
    @cached_property
    def policies(self) -> dict:
        """Missing-value decisions of the four tables, planned together (one job for their patterns)."""
        frames = {t: (self.raw(t), cleaning.data_columns(self.raw(t))) for t in cleaning.CLEANERS}
        return plan_missing_policies(frames)

    @cached_property
    def cleaned_orders(self) -> cleaning.Cleaned:
        return cleaning.clean_orders(self.raw("orders"), self.policies["orders"])

    @cached_property
    def cleaned_customers(self) -> cleaning.Cleaned:
        return cleaning.clean_customers(self.raw("customers"), self.policies["customers"])

    @cached_property
    def cleaned_products(self) -> cleaning.Cleaned:
        return cleaning.clean_products(self.raw("products"), self.policies["products"])

    @cached_property
    def cleaned_items(self) -> cleaning.Cleaned:
        return cleaning.clean_order_items(self.raw("order_items"), self.policies["order_items"])

    def cleaned(self, table: str) -> cleaning.Cleaned:
        return {
            "orders": lambda: self.cleaned_orders,
            "customers": lambda: self.cleaned_customers,
            "products": lambda: self.cleaned_products,
            "order_items": lambda: self.cleaned_items,
        }[table]()

    # warehouse ---------------------------------------------------------------------------
    @cached_property
    def dim_customers_pos(self) -> DataFrame:
        return warehouse.build_dim_customers(self.cleaned_customers.df)

    @cached_property
    def dim_products_pos(self) -> DataFrame:
        return warehouse.build_dim_products(self.cleaned_products.df)

    @property
    def dim_customers(self) -> DataFrame:
        return self.dim_customers_pos.drop(POS)

    @property
    def dim_products(self) -> DataFrame:
        return self.dim_products_pos.drop(POS)

    @cached_property
    def dim_date(self) -> DataFrame:
        return warehouse.build_dim_date(self.spark, *self.calendar)

    @cached_property
    def lines_with_keys(self) -> DataFrame:
        return self.resolve_lines(self.dim_customers_pos, self.dim_products_pos)

    def resolve_lines(self, dim_customers: DataFrame, dim_products: DataFrame, product_ids: bool = True) -> DataFrame:
        """The cleaned lines with their orders' headers and their keys in the given dimensions."""
        orders, items = self.cleaned_orders, self.cleaned_items
        return warehouse.resolve_lines(
            items.df if items.repeated is None else items.repeated,
            orders.df if orders.repeated is None else orders.repeated,
            dim_customers,
            dim_products,
            *self.calendar,
            repeated=orders.repeated is not None,
            repeated_lines=items.repeated is not None,
            product_ids=product_ids,
        )

    @cached_property
    def resolved_lines(self) -> DataFrame:
        """Stored once: numbering the fact's lines reads them twice."""
        return stored_copy(self.lines_with_keys.drop("shipping_limit_date"))

    @cached_property
    def fact_orders_pos(self) -> DataFrame:
        return warehouse.build_fact_orders(self.resolved_lines)

    @property
    def fact_orders(self) -> DataFrame:
        return self.fact_orders_pos.drop(POS)

    # staging and marts -------------------------------------------------------------------
    @cached_property
    def stg_customers(self) -> DataFrame:
        return staging.stg_customers(self.dim_customers, self.as_of)

    @cached_property
    def stg_products(self) -> DataFrame:
        return staging.stg_products(self.dim_products, self.as_of)

    @cached_property
    def stg_orders(self) -> DataFrame:
        return staging.stg_orders(self.fact_orders, self.as_of)

    @cached_property
    def unstored_fact(self) -> DataFrame:
        """``fact_orders`` for jobs that read it once and without ``order_key``: no lines are stored, and Spark leaves out the numbering."""
        lines = self.resolve_lines(self.dim_customers_pos, self.dim_products_pos, product_ids=False)
        return warehouse.build_fact_orders(lines).drop(POS)

    @cached_property
    def delivered_lines(self) -> DataFrame:
        """``stg_orders`` made from :attr:`unstored_fact`, for the same kind of job."""
        return staging.stg_orders(self.unstored_fact, self.as_of)

    @cached_property
    def fct_customer_metrics(self) -> DataFrame:
        return marts.fct_customer_metrics(self.delivered_lines, self.stg_customers, self.as_of)

    @cached_property
    def fct_product_performance(self) -> DataFrame:
        return marts.fct_product_performance(self.delivered_lines, self.stg_products, self.as_of)

    @cached_property
    def fct_monthly_revenue(self) -> DataFrame:
        return marts.fct_monthly_revenue(self.delivered_lines, self.as_of)
