"""A later delivery applied to a warehouse gives what a full build gives."""

import datetime as dt
import glob
import os

import pytest
from pyspark.sql import DataFrameWriter

from quitanda.plans import jobs
from quitanda.plans.pipeline import MODELS, WAREHOUSE_TABLES

KEYS = ("customer_key", "product_key", "order_key", "updated_at")


def _columns_of_copies(spark, folder, monkeypatch, job):
    found, write = [], DataFrameWriter.parquet
    monkeypatch.setattr(DataFrameWriter, "parquet", lambda self, path, *a, **b: (found.append((path, self._df.columns)), write(self, path, *a, **b))[1])
    job(spark, folder)
    return [columns for path, columns in found if os.path.basename(path).startswith("copy-")]


@pytest.mark.parametrize("job", ["fct_customer_metrics", "row_reconciliation", "churn_prediction"])
def test_jobs_that_read_lines_once_keep_no_copy_of_them(spark, sf0001, monkeypatch, job):
    copies = _columns_of_copies(spark, sf0001, monkeypatch, getattr(jobs, job))
    assert copies and not any("order_item_id" in columns for columns in copies)
