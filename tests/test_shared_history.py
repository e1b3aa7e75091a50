"""Tests that features are built only once when a job trains on and scores the same dates."""

from collections import Counter

from tests.comparison import assert_same_rows
from tests.shops import make_item, make_sale
from tillcast.features.matrix import FeatureAssembler, build_feature_scope
from tillcast.features.registry import FEATURE_NAMES
from tillcast.models.training import saved_model_scoring
from tillcast.snapshots import Snapshots
from tillcast.sources.tables import Sources, open_sources


def test_training_and_scoring_read_each_event_table_once(spark, shop, monkeypatch):
    original_getitem = Sources.__getitem__
    read_counts = Counter()

    def counting_getitem(sources, name):
        read_counts[name] += 1
        return original_getitem(sources, name)

    monkeypatch.setattr(Sources, "__getitem__", counting_getitem)
    orders = [make_sale(day, 1, f"2024-06-{day} 12:00", qty=2) for day in (28, 29, 30)]
    source = shop(catalog_item=[make_item(1, 10), make_item(2, 20)], order_event=orders)
    scored_rows = saved_model_scoring(spark, source, days=3).collect()
    assert Counter((row.sku, row.sales) for row in scored_rows) == {
        (10, 2): 3,
        (20, 0): 3,
    }
    event_tables = ("order_event", "click_event", "competitor_price", "item_history")
    assert [read_counts[name] for name in event_tables] == [1] * len(event_tables)


def test_reused_features_match_recomputed_for_date_and_feature_subset(
    spark, awkward_shop
):
    scope = build_feature_scope(open_sources(spark, awkward_shop), Snapshots())
    subset = Snapshots(offsets=[2, 5, 6]), [
        "sales_2n",
        "sizes",
        "competitor_qty",
        "cart_qty",
    ]
    with_reuse, without_reuse = (
        FeatureAssembler(scope, FEATURE_NAMES, days_reused=reuse)
        for reuse in (True, False)
    )
    assert_same_rows(with_reuse.rows(*subset), without_reuse.rows(*subset))
