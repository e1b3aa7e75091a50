"""Tests that multiple feature sets share computation but each get their own dataset splits."""

from unittest.mock import Mock

from tests.comparison import assert_same_rows
from tillcast.datasets import splits
from tillcast.features import registry
from tillcast.features.registry import Recipe


def test_feature_sets_get_separate_splits_and_share_price_features(
    spark, awkward_shop, monkeypatch
):
    feature_sets = [
        ["prices", "peer_qty", "views_qty"],
        ["prices", "peer_qty", "sales_n"],
        ["prices"],
    ]
    price_features_spy = Mock(wraps=registry.price_features)
    drawn_from_spy = Mock(wraps=splits.drawn_from)
    monkeypatch.setattr(registry, "price_features", price_features_spy)
    monkeypatch.setattr(splits, "drawn_from", drawn_from_spy)
    all_splits = splits.build_splits_per_feature_set(
        spark, awkward_shop, feature_sets, offsets=range(2, 9)
    )
    assert (price_features_spy.call_count, drawn_from_spy.call_count) == (1, 2)
    for features, actual in zip(feature_sets, all_splits, strict=True):
        feature_config = Recipe(features)
        expected = splits.build_splits(
            spark, awkward_shop, offsets=range(2, 9), recipe=feature_config
        )
        assert actual.recipe == feature_config and not actual.train.isEmpty()
        assert_same_rows(actual.labelled(), expected.labelled())
