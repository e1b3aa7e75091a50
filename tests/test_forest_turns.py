"""Tests that jobs fitting multiple forests limit concurrency to bound resource usage."""

import time

from pyspark.sql.functions import col, lit

from tillcast.models import demand
from tillcast.session import map_concurrently


def test_large_forests_are_fitted_sequentially(spark, monkeypatch):
    active_fits, concurrency_counts = [], []

    def slow_fit(regressor, df):
        active_fits.append(regressor)
        time.sleep(1)
        concurrency_counts.append(len(active_fits))
        active_fits.remove(regressor)

    monkeypatch.setattr(demand.RandomForestRegressor, "fit", slow_fit)
    monkeypatch.setattr(demand, "ROWS_PER_TASK", 10)
    train_df = spark.range(100).select(
        col("id").alias("case_id"), lit([1.0]).alias("inputs")
    )
    map_concurrently(
        spark, lambda seed: demand.MeanForest.fit(train_df, 1, 1, seed), range(3)
    )
    assert concurrency_counts == [1, 1, 1]
