"""Tests that only hot keys are spread across multiple salt buckets."""

from pyspark.sql.functions import col

from tests.comparison import collect_tuples
from tillcast.functions.literals import create_local_df
from tillcast.operators import skew


def test_empty_keys_get_one_salt_bucket_and_do_not_displace_hot_keys(
    spark, monkeypatch
):
    monkeypatch.setattr(skew, "HOT_KEYS", 2)
    sizes_df = create_local_df(
        spark, [(1, None), (2, None), (3, 50), (4, 1)], "sku bigint, items bigint"
    )
    replicated_df = skew.Lanes(sizes_df, ["sku"], col("items") / 10).copy(sizes_df)
    assert collect_tuples(replicated_df.groupBy("sku").count()) == [
        (1, 1),
        (2, 1),
        (3, 5),
        (4, 1),
    ]
