"""Which customers will not order again soon, learned from what became of earlier ones."""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quitanda.sources.tables import stored_copy

#: What the model looks at. The logarithms keep a few very large buyers from deciding the fit.
FEATURES = {
    "log_orders": "log1p(orders)",
    "log_days": "log1p(days_since_last_order)",
    "late_share": "late_orders / orders",
    "log_order_value": "log1p(double(revenue) / orders)",
}


def _fit(rows: DataFrame) -> LogisticRegressionModel:
    return LogisticRegression(featuresCol="features", labelCol="churned", family="binomial", regParam=1e-4, maxIter=50).fit(rows)


def _scored(model: LogisticRegressionModel, rows: DataFrame) -> DataFrame:
    return model.transform(rows).withColumn("churn_probability", vector_to_array("probability")[1])


def churn_prediction(snapshots: DataFrame, days: int = 90) -> DataFrame:
    """For every customer of the newest snapshot: the probability that they order nothing in the next ``days``.

    ``snapshots`` has the columns of ``customers.churn_training_set``; ``bought_again`` is null where the outcome is still
    open. The newest snapshot with an outcome judges a model that was fitted only on snapshots whose ``days`` had passed by
    then. ``held_out_auc`` is the share of pairs that this model ranks rightly, and ``held_out_expected`` and
    ``held_out_churned`` are the expected and the true share of customers who left. The probabilities come from a second
    model, fitted on all known outcomes. Without any earlier outcome, all four are null.
    """
    rows = stored_copy(snapshots.withColumn("churned", F.when(F.col("bought_again"), 0.0).when(~F.col("bought_again"), 1.0)))
    newest, last = rows.agg(F.max("snapshot_date"), F.max(F.when(F.col("churned").isNotNull(), F.col("snapshot_date")))).first()
    rows = VectorAssembler(inputCols=list(FEATURES), outputCol="features").transform(rows.withColumns({c: F.expr(e) for c, e in FEATURES.items()}))
    known, current = rows.where("churned IS NOT NULL"), rows.where(F.col("snapshot_date") == F.lit(newest))
    earlier = known.where(F.date_add("snapshot_date", days) <= F.lit(last))
    if earlier.isEmpty():
        auc = expected = churned = None
        current = current.withColumn("churn_probability", F.lit(None).cast("double"))
    else:
        held_out = _scored(_fit(earlier), known.where(F.col("snapshot_date") == F.lit(last)))
        auc = BinaryClassificationEvaluator(labelCol="churned").evaluate(held_out)
        expected, churned = held_out.agg(F.avg("churn_probability"), F.avg("churned")).first()
        current = _scored(_fit(known), current)
    return current.select(
        "customer_id",
        "snapshot_date",
        "churn_probability",
        F.lit(auc).cast("double").alias("held_out_auc"),
        F.lit(expected).cast("double").alias("held_out_expected"),
        F.lit(churned).cast("double").alias("held_out_churned"),
    )
