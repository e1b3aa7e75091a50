"""Tests that run jobs on small inputs and compare them with hand-calculated results."""

from datetime import date

import pytest
from pytest import approx

from tests.comparison import collect_tuples
from tests.shops import at, make_click, make_item, make_sale, make_price_record
from tillcast.jobs import JOBS


def june(day: int) -> date:
    return date(2024, 6, day)


def make_quote(item_id: int, time: str | None, price: float | None) -> dict:
    return {"item_id": item_id, "price": price, "price_time": time and at(time)}


def make_category_listings(*pairs: tuple) -> list[dict]:
    return [{"sku": sku, "nav_category_id": category} for sku, category in pairs]


def make_price_history(prices: dict[int, float]) -> list[dict]:
    return [
        make_price_record(item_id, item_id, "2024-01-01", price)
        for item_id, price in prices.items()
    ]


@pytest.fixture
def run(spark, shop):
    """Return a function that runs a job on source tables built from the given rows."""
    return lambda job, **tables: JOBS[job](spark, shop(**tables))


def test_only_enabled_in_stock_and_classified_items_are_sellable(run):
    unsellable_overrides = (
        {"enabled_for_sale": 0},
        {"free_qty": 0},
        {"free_qty": None},
        {"brand_id": 9},
        {"type_id": None},
    )
    items = [
        make_item(1, 10),
        make_item(2, None, free_qty=1),
        *(
            make_item(3 + n, 30, **fields)
            for n, fields in enumerate(unsellable_overrides)
        ),
    ]
    assert collect_tuples(run("sellable_sku_base", catalog_item=items)) == [
        (1, 10, "goods", "plain"),
        (2, None, "goods", "plain"),
    ]


def test_top100_orders_by_sku_then_item_with_nulls_last(run):
    items = [make_item(0, None), *(make_item(200 - n, min(n, 98)) for n in range(102))]
    item_ids = collect_tuples(run("sellable_sku_top100", catalog_item=items), "item_id")
    assert item_ids == [(n,) for n in (99, 100, *range(103, 201))]


def test_scoring_sku_base_keeps_duplicate_unmatched_and_null_skus(run):
    scoring_skus = [{"sku": sku} for sku in (10, 10, 99, None)]
    result_df = run(
        "scoring_sku_base",
        catalog_item=[make_item(1, 10, free_qty=0, brand_id=9)],
        scoring_sku=scoring_skus,
    )
    assert collect_tuples(result_df) == [
        (None,) * 4,
        *[(10, 1, "goods", None)] * 2,
        (99, None, None, None),
    ]


SALES_TABLES = {
    "catalog_item": [make_item(1, 10), make_item(2, 10), make_item(3, 10, free_qty=0)],
    "order_event": [
        make_sale(1, 1, "2024-06-02 00:00", qty=1),
        *[make_sale(2, 2, "2024-06-02 00:00:00.000001", qty=2)] * 2,
        make_sale(3, 1, "2024-06-01 23:59:59.999999", qty=-8),
        make_sale(4, 1, "2024-06-05 12:00", qty=None),
        make_sale(5, 3, "2024-06-02 12:00", qty=100),
        make_sale(6, 1, "2024-06-02 12:00", qty=100, action_code=7),
    ],
}


def test_daily_sales_counts_midnight_sale_in_both_days(run):
    assert collect_tuples(run("daily_sales", **SALES_TABLES)) == [
        (june(1), 10, -7),
        (june(2), 10, 5),
        (june(5), 10, None),
    ]


@pytest.mark.parametrize(
    "job, units", [("sku_day_panel", "units"), ("calendar_feature_matrix", "sales")]
)
def test_calendar_day_jobs_count_midnight_sale_once(run, job, units):
    result_df = run(job, **SALES_TABLES)
    assert result_df.count() == 61
    nonzero_sales = collect_tuples(
        result_df.filter(f"{units} != 0"), "snapshot_date", "day_of_week", units
    )
    assert nonzero_sales == [(june(1), 7, -8), (june(2), 1, 5)]


def test_sale_falls_in_seven_sliding_windows(run):
    rows = collect_tuples(
        run("stream_trailing_sales", **SALES_TABLES).filter(
            "item_id = 1 AND month(window_start) = 6"
        )
    )
    assert rows == [
        (june(1), 1, 3, -7),
        (june(2), 1, 2, 1),
        *((june(day), 1, 1, 0) for day in (3, 4, 5)),
    ]


VARIANT_TABLES = {
    "catalog_item": [
        make_item(1, 10, width_cm=1.0),
        make_item(2, 10, width_cm=1.0),
        make_item(3, 10),
        make_item(4, 20),
        make_item(5, 20, width_cm=9.0, free_qty=0),
    ],
    "item_history": make_price_history({1: 5.0, 2: 6.0, 3: 7.0, 4: 8.0}),
    "nav_category": make_category_listings(
        (10, 1), (10, 2), (10, 3), (20, 3), (20, 3), (20, None), (99, 3)
    ),
}


def test_sku_fans_out_per_distinct_size_and_peer_count(run):
    assert collect_tuples(run("sku_sizes", **VARIANT_TABLES), "sku", "width_cm") == [
        (10, None),
        (10, 1),
        (20, None),
    ]
    assert collect_tuples(run("category_peer_counts", **VARIANT_TABLES)) == [
        (10, 3),
        (10, 5),
        (20, 5),
    ]
    assert collect_tuples(run("sku_fanout_audit", **VARIANT_TABLES)) == [
        (10, 3, 3, 2, 2, 12)
    ]


def test_feature_profile_counts_all_rows_per_sku(run):
    profile_df = run("feature_profile", **VARIANT_TABLES).filter(
        "snapshot_date = '2024-06-30'"
    )
    result_df = profile_df.filter("feature_name IN ('sales', 'web_price')").drop(
        "snapshot_date"
    )
    assert collect_tuples(result_df) == [
        ("sales", 0, 13, *[None] * 4),
        ("web_price", 13, 0, 5, 8, approx(80 / 13), 6),
    ]


def test_scoring_rows_are_imputed_with_historical_medians(run):
    result_df = run("scoring_rows_imputed", **VARIANT_TABLES, scoring_sku=[{"sku": 77}])
    assert collect_tuples(
        result_df, "sku", "web_price", "width_cm", "peer_qty", "views_qty"
    ) == [(77, 6, 1, 5, None)]


def test_feature_export_contains_non_null_values_for_previous_day(run):
    result_df = run(
        "feature_tables_export",
        catalog_item=[make_item(1, 10, width_cm=2.0)],
        order_event=[
            make_sale(1, 1, "2024-07-01 00:00", qty=3),
            make_sale(2, 1, "2024-06-25 00:00", qty=4),
        ],
        click_event=[make_click("77", "2024-06-30"), make_click("10", "2024-06-29")],
    )
    assert collect_tuples(result_df) == [
        ("day_of_week", 10, 1),
        ("sales", 10, 3),
        ("sales_4n", 10, 4),
        ("views_qty", 77, 1),
        ("width_cm", 10, 2),
    ]


@pytest.mark.parametrize("job", ["competitor_price_stats", "stream_competitor_stats"])
def test_competitor_quotes_are_aggregated_across_items_per_sku(run, job):
    quotes = [
        make_quote(1, "2024-06-02 00:00", 6.0),
        *[make_quote(2, "2024-06-02 09:00", 0.0)] * 2,
    ]
    quotes += [make_quote(1, "2024-06-04 09:00", None), make_quote(1, None, 1.0)]
    assert collect_tuples(
        run(
            job,
            catalog_item=[make_item(1, 10), make_item(2, 10)],
            competitor_price=quotes,
        )
    ) == [
        (june(1), 10, 1, 6, 6, 6),
        (june(2), 10, 3, 0, 2, 6),
        (june(4), 10, 0, None, None, None),
    ]


def test_moving_average_baseline_spreads_sale_over_four_later_days(run):
    tables = {
        "catalog_item": [make_item(1, 10), make_item(2, 20)],
        "order_event": [make_sale(1, 1, "2024-06-10 12:00", qty=8)],
    }
    assert collect_tuples(run("naive_sku_mae", **tables)) == [
        (10, 8, approx(16 / 61), 8),
        (20, 0, 0, 0),
    ]
    errors = collect_tuples(run("naive_segment_mae", **tables).filter("mae > 0"))
    assert errors == [
        (june(10), "positive", 1, 8, -8),
        *((june(day), "zero", 2, 1, 1) for day in range(12, 16)),
    ]


def test_formula_price_is_twice_cost_unless_capped_by_competitors(run):
    tables = {
        "catalog_item": [make_item(1, 10), make_item(2, 10)],
        "scoring_sku": [{"sku": 10}],
        "item_history": [
            make_price_record(n, n, "2024-06-30", 10.0, base_price=7.5) for n in (1, 2)
        ],
        "order_event": [make_sale(1, 1, "2024-06-01", qty=900)],
        "competitor_price": [
            make_quote(1, "2024-06-09", price) for price in (0.0, 11.0, 13.0)
        ],
    }
    assert collect_tuples(run("formula_optimal_price", **tables)) == [
        (1, 10, 50, 7.5, 15, 400, 3_000, 2_250),
        (2, 10, 0, 7.5, 10, 0, 0, 0),
    ]
    assert collect_tuples(run("competitor_capped_price", **tables)) == [
        (1, 12, 20, 12, 625, 2_812.5, 187.5),
        (2, None, 0, 10, 0, 0, 0),
    ]


def test_margin_rollup_groups_unknown_items_separately(run):
    orders = [make_sale(1, 1, "2024-06-01", qty=2)] * 2 + [
        make_sale(2, 9, "2024-06-01", qty=3)
    ]
    tables = {
        "catalog_item": [make_item(1, 10)],
        "item_history": make_price_history({1: 5.0}),
    }
    assert collect_tuples(run("margin_rollup", **tables, order_event=orders)) == [
        ("total", None, None, 2, 1, 5, 10, 8),
        ("type", None, None, 1, 1, 3, 0, 0),
        ("type", 1, None, 1, 0, 2, 10, 8),
        ("type_brand", None, None, 1, 1, 3, 0, 0),
        ("type_brand", 1, 1, 1, 0, 2, 10, 8),
    ]


def test_price_change_response_compares_week_before_and_after(run):
    units = {"06-02 23:59": 100, "06-03 00:00": 6, "06-10 00:00": 2, "06-17 00:00": 100}
    result_df = run(
        "price_change_response",
        item_history=[
            make_price_record(1, 1, "2024-05-01", 10.0),
            make_price_record(2, 1, "2024-06-10", 30.0),
            make_price_record(3, 1, "2024-06-24 00:01", 9.0),
        ],
        order_event=[
            make_sale(n, 1, f"2024-{time}", qty=units[time])
            for n, time in enumerate(units)
        ],
    )
    assert collect_tuples(result_df) == [(1, at("2024-06-10"), 10, 30, 6, 2, -1)]


def test_discount_band_uses_discount_as_of_start_of_day(run):
    result_df = run(
        "discount_band_demand",
        catalog_item=[make_item(1, 10)],
        item_history=[
            make_price_record(1, 1, "2024-06-25", 9.0),
            make_price_record(2, 1, "2024-06-28 00:01", 9.0, item_discount=7.5),
        ],
        order_event=[
            make_sale(1, 1, "2024-06-28 12:00", qty=2),
            make_sale(2, 1, "2024-06-29", qty=6),
        ],
    )
    assert collect_tuples(result_df) == [(1, 0, 4, 1, 2, 0.5), (1, 10, 2, 1, 6, 3)]


UNDERCUT_TABLES = {
    "catalog_item": [make_item(1, 10)],
    "item_history": make_price_history({1: 8.0}),
    "nav_category": make_category_listings((10, 1), (10, 1)),
    "order_event": [make_sale(1, 1, "2024-06-10 12:00", qty=3)],
    "competitor_price": [
        make_quote(1, f"2024-06-{day:02}", price)
        for day, price in ((9, 4.0), (9, 4.0), (10, 2.0), (11, 8.0), (13, 4.0))
    ],
}


def test_undercut_spell_ends_on_equal_price_or_missing_quote(run):
    assert collect_tuples(run("competitor_undercut_spells", **UNDERCUT_TABLES)) == [
        (10, june(9), june(10), 2, 3, 0.75),
        (10, june(13), june(13), 1, 0, 0.5),
    ]
    alerts_df = run("stream_undercut_alerts", **UNDERCUT_TABLES).selectExpr(
        "day(price_time) AS day", "price_gap"
    )
    assert collect_tuples(alerts_df) == [(9, 0.5), (10, 0.75), (13, 0.5)]


def test_price_index_is_geometric_mean_per_week_starting_monday(run):
    assert collect_tuples(run("competitor_price_index", **UNDERCUT_TABLES)) == [
        (1, june(3), 1, 1, 1, approx(2)),
        (1, june(10), 3, 1, 2, approx(2)),
    ]


def test_outliers_require_five_quotes_and_over_4x_deviation_from_median(run):
    quotes = [make_quote(1, None, price) for price in (0.0, 1.9, 2.0, 8.0, 32.0, 33.0)]
    quotes += [make_quote(2, None, price) for price in (1.0, 1.0, 1.0, 99.0)]
    assert collect_tuples(
        run("competitor_price_outliers", competitor_price=quotes)
    ) == [(1, None, 1.9, 8, 5, "low"), (1, None, 33, 8, 5, "high")]


def test_peer_prices_exclude_the_sku_itself(run):
    result_df = run(
        "category_peer_prices",
        catalog_item=[make_item(n, n) for n in (1, 2, 3, 4)],
        item_history=make_price_history({1: 2.0, 2: 6.0, 3: 6.0, 4: 0.0}),
        nav_category=make_category_listings(
            (1, 7), (1, 7), (2, 7), (3, 7), (4, 7), (1, 8)
        ),
    )
    assert collect_tuples(result_df) == [
        (7, 1, 2, 2, 0, 6, 6),
        (7, 2, 6, 2, 1, 4, 2),
        (7, 3, 6, 2, 1, 4, 2),
        (8, 1, 2, 0, 0, None, None),
    ]


def test_top_sellers_are_limited_to_ten_with_ties_broken_by_lower_sku(run):
    result_df = run(
        "category_top_sellers",
        catalog_item=[make_item(n, n) for n in range(12)],
        nav_category=make_category_listings(*((n, 7) for n in range(12))),
        order_event=[
            make_sale(n, n, "2024-06-01", qty=9 if n == 11 else 1) for n in range(12)
        ],
    )
    assert collect_tuples(result_df) == [
        (7, 1, 11, 9, 0.45),
        *((7, n + 2, n, 1, 0.05) for n in range(9)),
    ]


def test_top_viewed_skus_are_limited_to_100(run):
    clicks = [
        make_click(raw_sku, "2024-06-01")
        for n in range(1, 101)
        for raw_sku in (f"{n}", f"0{n}")
    ]
    result_df = run(
        "approx_top_viewed_skus", click_event=[make_click("0", "2024-06-01"), *clicks]
    )
    assert collect_tuples(result_df) == [(n, 2, 201) for n in range(1, 101)]


def test_funnel_deduplicates_page_views_and_sales(run):
    clicks = [
        make_click("10", "2024-06-01", action)
        for action in ("view", "to_cart", "increment")
    ]
    result_df = run(
        "view_cart_sale_funnel",
        catalog_item=[make_item(1, 10), make_item(2, 20)],
        click_event=[*clicks, clicks[0] | {"page_view_id": 2}],
        order_event=[make_sale(1, 1, "2024-06-01")] * 2
        + [make_sale(2, 1, "2024-06-01", qty=-1)],
    )
    assert collect_tuples(result_df) == [
        (10, 2, 1, 1, 0.5, 0.5),
        (20, 0, 0, 0, None, None),
    ]


def test_missed_demand_reports_first_matching_reason(run):
    items = [
        make_item(1, 1),
        make_item(2, 2, enabled_for_sale=None, free_qty=0),
        make_item(3, 3, free_qty=0),
        make_item(4, 3, enabled_for_sale=0),
        make_item(5, 4, brand_id=9),
    ]
    result_df = run(
        "missed_demand",
        catalog_item=items,
        click_event=[make_click(str(n), "2024-06-01") for n in range(1, 6)],
    )
    reasons = ("disabled", "out_of_stock", "unclassified", "unknown")
    assert collect_tuples(result_df) == [
        (sku, reason, 1, 0, 1, june(1)) for sku, reason in enumerate(reasons, start=2)
    ]


def test_intermittency_and_weekday_index_for_sku_sold_on_two_mondays(run):
    tables = {
        "catalog_item": [make_item(1, 10), make_item(2, 20)],
        "order_event": [
            make_sale(1, 1, "2024-06-03", qty=1),
            make_sale(2, 1, "2024-06-17", qty=3),
        ],
    }
    assert collect_tuples(run("demand_intermittency", **tables)) == [
        (10, 2, 14, 2, 0.25, 33),
        (20, 0, None, None, None, 61),
    ]
    weekdays = collect_tuples(run("weekday_demand_index", **tables))
    assert weekdays[:2] == [(1, 1, 18, 0, 0), (1, 2, 16, 4, approx(61 / 8))]


def test_substitutes_are_ranked_by_page_view_overlap(run):
    skus_by_page = {1: (10, 20, 30, 99), 2: (10, 30, 30), 3: (30,), None: (10, 20)}
    result_df = run(
        "co_viewed_substitutes",
        catalog_item=[make_item(sku, sku, free_qty=0) for sku in (10, 20, 30)],
        nav_category=make_category_listings((10, 7), (20, 7), (30, None), (10, None)),
        click_event=[
            make_click(str(sku), "2024-06-01") | {"page_view_id": page}
            for page in skus_by_page
            for sku in skus_by_page[page]
        ],
    )
    assert collect_tuples(result_df.filter("sku = 10")) == [
        (10, 1, 30, 2, 2 / 3, False),
        (10, 2, 20, 1, 0.5, True),
    ]


def test_cross_elasticity_is_one_when_sales_start_after_substitute_price_doubles(run):
    result_df = run(
        "substitute_cross_elasticity",
        catalog_item=[make_item(1, 10), make_item(2, 20)],
        click_event=[make_click("10", "2024-06-01"), make_click("20", "2024-06-01")],
        item_history=[
            *make_price_history({1: 5.0, 2: 5.0}),
            make_price_record(3, 2, "2024-06-01", 10.0),
        ],
        order_event=[make_sale(day, 1, f"2024-06-{day:02}") for day in range(1, 31)],
    )
    assert collect_tuples(result_df) == [
        (10, 61, approx(0), approx(1, abs=0.002)),
        (20, 61, 0, 0),
    ]


def test_single_bulk_order_causes_stockout_in_7_of_55_windows(run):
    result_df = run(
        "stockout_risk",
        catalog_item=[make_item(1, 10)],
        order_event=[make_sale(1, 1, "2024-06-10", qty=11)],
    )
    assert collect_tuples(result_df) == [(10, 5, 1.4, 7 / 55, 11, 6)]
