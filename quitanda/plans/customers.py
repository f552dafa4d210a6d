"""Customer scores for campaigns, and the history of customers' addresses."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quitanda.functions.text import lower_strip
from quitanda.functions.timestamps import elapsed_days
from quitanda.operators.ranks import with_count_below
from quitanda.plans import marts
from quitanda.sources.raw import POS
from quitanda.sources.tables import cut_lineage, stored_copy

ADDRESS = ("customer_zip_code_prefix", "customer_city", "customer_state")
#: Positions in the export whose records of one customer are put in order together.
_BLOCK_BITS = 16


def rfm_scores(stg_orders: DataFrame, stg_customers: DataFrame) -> DataFrame:
    """Per buyer: days since the latest order, orders and revenue, each with a score from 1 (worst) to 5.

    A score depends on the share of buyers that are strictly worse, so equal values have equal scores.
    """
    orders = marts.order_grain(stg_orders, ["customer_key"])
    buyers = orders.groupBy("customer_key").agg(
        F.max("last_ts").alias("latest"), F.count("*").alias("orders"), F.sum("price_sum").cast("decimal(20,2)").alias("revenue")
    )
    buyers = cut_lineage(buyers.join(stg_customers.select("customer_key", "customer_id"), "customer_key"))
    newest, n = buyers.agg(F.max("latest"), F.count("*")).first()
    buyers = buyers.withColumn("recency_days", elapsed_days(F.col("latest"), F.lit(newest and newest.isoformat(" ")).cast("timestamp_ntz")))
    buyers = buyers.withColumn("recent", -F.col("recency_days"))
    for value in ("recent", "orders", "revenue"):
        buyers = with_count_below(buyers, value, f"{value}_worse")

    def score(value: str, name: str) -> Column:
        return F.expr(f"int(1 + 5 * {value}_worse div {max(n, 1)})").alias(name)

    scores = score("recent", "recency_score"), score("orders", "frequency_score"), score("revenue", "revenue_score")
    return buyers.select("customer_id", "recency_days", "orders", "revenue", *scores)


def churn_training_set(stg_orders: DataFrame, stg_customers: DataFrame, days: int = 90, with_open: bool = False) -> DataFrame:
    """What was known of each customer at every month's start, and whether they bought in the ``days`` from then on.

    ``with_open`` adds the months' starts since which fewer days have passed; their ``bought_again`` is null.

    An order is known once it was both placed and delivered. Orders are summed for the month's start at which they become
    known, and running totals over a customer's few months give each snapshot: no order is copied to all later ones.
    """
    bought, delivered = F.col("order_purchase_timestamp"), F.col("order_delivered_customer_date")
    orders = stg_orders.groupBy("customer_key", "order_id", bought, delivered).agg(
        F.sum("price").alias("revenue"), F.bool_or(F.col("delivery_status") == "Late").cast("int").alias("late")
    )
    orders = stored_copy(orders.withColumn("day", F.to_date(bought)))
    judged = F.trunc(F.date_sub(F.max("day"), days), "month")
    last = orders.agg(judged.alias("judged"), (F.trunc(F.max("day"), "month") if with_open else judged).alias("last"))  # one row
    known = orders.where(delivered.isNotNull()).groupBy(
        "customer_key", F.add_months(F.trunc(F.greatest(bought, delivered), "month"), 1).alias("snapshot_date")
    )
    known = known.agg(F.count("*").alias("n"), F.sum("late").alias("late"), F.sum("revenue").alias("revenue"), F.max(bought).alias("latest"))
    spans = known.groupBy("customer_key").agg(F.min("snapshot_date").alias("first")).join(F.broadcast(last), F.col("first") <= F.col("last"))
    month = F.expr("interval 1 month")
    snapshots = spans.select("customer_key", "judged", F.explode(F.sequence("first", "last", month)).alias("snapshot_date"))
    begin = F.add_months(F.trunc(F.date_sub("day", days), "month"), 1)
    again = orders.select("customer_key", F.explode(F.sequence(begin, F.trunc("day", "month"), month)).alias("snapshot_date")).distinct()
    keys = ["customer_key", "snapshot_date"]
    rows = snapshots.join(known, keys, "left").join(again.withColumn("again", F.lit(True)), keys, "left")
    so_far = Window.partitionBy("customer_key").orderBy("snapshot_date").rowsBetween(Window.unboundedPreceding, 0)
    rows = rows.select(
        *keys,
        F.sum("n").over(so_far).alias("orders"),
        F.sum("late").over(so_far).cast("long").alias("late_orders"),
        F.sum("revenue").over(so_far).cast("decimal(20,2)").alias("revenue"),
        elapsed_days(F.max("latest").over(so_far), F.col("snapshot_date").cast("timestamp_ntz")).cast("long").alias("days_since_last_order"),
        F.when(F.col("snapshot_date") <= F.col("judged"), F.coalesce("again", F.lit(False))).alias("bought_again"),
    )
    return stg_customers.select("customer_key", "customer_id").join(rows, "customer_key").drop("customer_key")


def address_history(filled: DataFrame) -> DataFrame:
    """Every address of each customer in export order, as versions 1, 2, ...

    ``filled`` holds all customer records after the missing-value policy, with ``_pos``. A record equal to the one before
    it adds nothing. A customer's records are put in order in blocks of export positions, and one row for each block
    carries the last address and the number of versions on to the next: no task holds a long history whole.
    """
    records = filled.withColumns({c: lower_strip(F.col(c)) for c in ("customer_city", "customer_state")})
    records = records.select("customer_id", *ADDRESS, POS, F.shiftright(POS, _BLOCK_BITS).alias("_blk"))
    address, inside = F.struct(*ADDRESS), Window.partitionBy("customer_id", "_blk").orderBy(POS)
    records = records.withColumn("_first", F.row_number().over(inside) == 1)
    records = records.withColumn("_new", ~F.col("_first") & ~address.eqNullSafe(F.lag(address).over(inside)))
    records = cut_lineage(records.where("_first or _new").withColumn("_n", F.count_if("_new").over(inside)))
    blocks = records.groupBy("customer_id", "_blk").agg(
        F.min_by(address, POS).alias("begin"), F.max_by(address, POS).alias("end"), F.max("_n").alias("new")
    )
    order = Window.partitionBy("customer_id").orderBy("_blk")  # a row for each block
    same = F.coalesce(F.lag("end").over(order).eqNullSafe(F.col("begin")), F.lit(False)) & (F.row_number().over(order) > 1)
    blocks = blocks.withColumn("_starts", F.when(same, 0).otherwise(1)).withColumn("_all", F.col("new") + F.col("_starts"))
    before = F.coalesce(F.sum("_all").over(order.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    blocks = blocks.select("customer_id", "_blk", "_starts", before.alias("_before"), F.sum("_all").over(Window.partitionBy("customer_id")).alias("_last"))
    found = records.join(blocks, ["customer_id", "_blk"]).where("_new or _starts = 1")
    version = (F.col("_before") + F.col("_starts") + F.col("_n")).cast("int")
    return found.select("customer_id", version.alias("version"), *ADDRESS, (version == F.col("_last")).alias("is_current"))
