"""Tests for streaming tables: exactly-once results across restarts and arbitrarily late data."""

from datetime import date
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col

from tests.comparison import assert_same_rows, collect_tuples, run_reference_query
from tests.shops import (
    at,
    make_edge_case_tables,
    make_click,
    make_item,
    make_sale,
    make_price_record,
    write_rows,
)
from tillcast.jobs import JOBS
from tillcast.snapshots import DEFAULT_RUN_DAY
from tillcast.sources.tables import Sources
from tillcast.streaming.cart_to_sale import LiveCartMatches
from tillcast.streaming.clicks import LiveClickCounts, stream_click_counts
from tillcast.streaming.feeds import ARRIVAL_COLUMNS, read_feed
from tillcast.streaming.prices import (
    LiveCompetitorStats,
    LiveCurrentPrices,
    UndercutAlerts,
)
from tillcast.streaming.sales import LiveDailySales, LiveTrailingSales
from tillcast.streaming.scoring import LivePredictions, stream_demand_scoring

STREAMING_TABLES = {
    "stream_click_counts": LiveClickCounts,
    "stream_daily_sales": LiveDailySales,
    "stream_trailing_sales": LiveTrailingSales,
    "stream_current_price": LiveCurrentPrices,
    "stream_competitor_stats": LiveCompetitorStats,
    "stream_undercut_alerts": UndercutAlerts,
    "stream_cart_to_sale": LiveCartMatches,
}


@pytest.mark.parametrize("name", STREAMING_TABLES)
def test_replayed_micro_batch_is_applied_exactly_once(
    spark, small_shop, tmp_path, interrupt, name
):
    interrupt(STREAMING_TABLES[name], "absorb", call=2, after=True)
    options = {"batches": 2, "output": str(tmp_path)}
    with pytest.raises(StreamingQueryException, match="stopped by the test"):
        JOBS[name](spark, small_shop, **options)
    assert_same_rows(
        JOBS[name](spark, small_shop, **options), run_reference_query(small_shop, name)
    )


@pytest.mark.parametrize("name", STREAMING_TABLES)
def test_rerun_ingests_new_source_rows(spark, shop, awkward_shop, tmp_path, name):
    tables = make_edge_case_tables(seed=7)
    static_tables = {"item_history"} if name == "stream_undercut_alerts" else set()
    partial_source = shop(
        **tables
        | {
            table: tables[table][::2]
            for table in ARRIVAL_COLUMNS.keys() - static_tables
        }
    )
    JOBS[name](spark, partial_source, batches=1, output=str(tmp_path))
    result_df = JOBS[name](spark, awkward_shop, batches=1, output=str(tmp_path))
    assert_same_rows(result_df, run_reference_query(awkward_shop, name))


def test_scoring_counts_later_requests_including_unlisted_skus(
    spark, shop, model, deliver, tmp_path
):
    model.save(spark, str(tmp_path), DEFAULT_RUN_DAY)
    for skus in ([10], [10, 10, 20, None]):
        source = shop(
            catalog_item=[make_item(1, 10)], scoring_sku=[{"sku": sku} for sku in skus]
        )
        predictions_df = stream_demand_scoring(
            spark, source, batches=1, output=str(tmp_path)
        )
    assert collect_tuples(predictions_df, "sku", "request_count") == [(10, 2), (20, 1)]
    features_df = spark.createDataFrame(
        run_reference_query(source, "scoring_feature_matrix")
    )
    table = LivePredictions(features_df, model, f"{tmp_path}/live", DEFAULT_RUN_DAY)
    unlisted_df = table.catch_up(deliver("scoring_sku", {"sku": 30}, {"sku": None}))
    assert collect_tuples(unlisted_df) == [(30, *collect_tuples(predictions_df)[1][1:])]


def test_streaming_predictions_match_batch_predictions(
    spark, medium_shop, model, tmp_path, interrupt
):
    model.save(spark, str(tmp_path), DEFAULT_RUN_DAY)
    interrupt(LivePredictions, "absorb", call=2, after=True)
    with pytest.raises(StreamingQueryException, match="stopped by the test"):
        stream_demand_scoring(spark, medium_shop, output=str(tmp_path))
    request_counts_df = (
        spark.read.parquet(f"{medium_shop}/scoring_sku.parquet").groupBy("sku").count()
    )
    expected = (
        model.predict(
            spark.createDataFrame(
                run_reference_query(medium_shop, "scoring_feature_matrix")
            )
        )
        .join(request_counts_df, "sku")
        .groupBy("sku", col("count").alias("request_count"))
        .agg(
            F.count("*").alias("row_count"), avg("prediction").alias("predicted_sales")
        )
    )
    assert_same_rows(
        stream_demand_scoring(spark, medium_shop, output=str(tmp_path)), expected
    )


@pytest.fixture
def deliver(spark, tmp_path):
    """Return a function that writes rows to a table's landing folder and reads it as a stream."""

    def write_to_feed(table, *rows):
        folder = tmp_path / table
        write_rows(folder / f"{len(list(folder.glob('*')))}.parquet", table, list(rows))
        return read_feed(spark, str(folder), table)

    return write_to_feed


@pytest.fixture
def one_item(spark, shop):
    return Sources.from_folder(spark, shop(catalog_item=[make_item(1, 10)]))


def test_deduplicates_sale_redelivered_a_year_later(one_item, deliver, tmp_path):
    table = LiveDailySales(one_item, str(tmp_path))
    first_sale = make_sale(1, 1, "2023-06-01 10:00", qty=2)
    table.catch_up(deliver("order_event", first_sale, make_sale(2, 1, "2024-06-01")))
    totals_df = table.catch_up(
        deliver("order_event", first_sale, make_sale(3, 1, "2023-06-01", qty=5))
    )
    assert collect_tuples(totals_df) == [
        (date(2023, 6, 1), 10, 2, 7),
        (date(2024, 6, 1), 10, 1, 1),
    ]


def test_out_of_order_price_does_not_overwrite_current_price(
    one_item, deliver, tmp_path
):
    table = LiveCurrentPrices(one_item, str(tmp_path), DEFAULT_RUN_DAY)
    query = table.follow(
        deliver("item_history", make_price_record(1, 1, "2024-06-20", 5.0)),
        "0.1 second",
    )
    try:
        query.processAllAvailable()
        deliver(
            "item_history",
            make_price_record(2, 1, "2024-06-01", 9.0),
            make_price_record(3, 2, "2024-06-01", 7.0),
        )
        query.processAllAvailable()
    finally:
        query.stop()
    assert collect_tuples(table.read(), "item_id", "web_price") == [(1, 5.0), (2, 7.0)]


def test_late_cart_events_match_sale_across_midnight(one_item, deliver, tmp_path):
    table = LiveCartMatches(one_item, str(tmp_path))
    order_feed = deliver("order_event", make_sale(1, 1, "2024-06-02 00:30"))
    feed = table.feed_of(order_feed, deliver("click_event"))
    assert collect_tuples(table.catch_up(feed), "cart_count", "last_cart_time") == [
        (0, None)
    ]
    times = [
        "01 23:29:59.999999",
        "01 23:30",
        "01 23:30",
        "02 00:30",
        "02 00:30:00.000001",
    ]
    deliver(
        "click_event",
        *(make_click("10", f"2024-06-{time}", "to_cart") for time in times),
    )
    matched_rows = collect_tuples(table.catch_up(feed), "cart_count", "last_cart_time")
    assert matched_rows == [(3, at("2024-06-02 00:30"))]


def test_empty_feed_produces_empty_table(spark, shop):
    assert stream_click_counts(spark, shop()).isEmpty()


def count_rows_per_file(folder: Path) -> dict[Path, int]:
    return {
        path: pq.read_metadata(path).num_rows for path in folder.rglob("part-*.parquet")
    }


def test_small_batch_writes_only_changed_rows_to_large_table(
    one_item, deliver, tmp_path
):
    output, ids = tmp_path / "live", range(2_000)
    price_table = LiveCurrentPrices(one_item, str(output), DEFAULT_RUN_DAY)
    match_table = LiveCartMatches(one_item, str(output))
    price_table.catch_up(
        deliver(
            "item_history", *(make_price_record(n, n, "2024-06-01", 5.0) for n in ids)
        )
    )
    sales = (make_sale(n, 1, f"2024-06-01 {'09:00' if n else '18:00'}") for n in ids)
    feed = match_table.feed_of(deliver("order_event", *sales), deliver("click_event"))
    match_table.catch_up(feed)
    existing_files = count_rows_per_file(output)

    current_prices_df = price_table.catch_up(
        deliver("item_history", make_price_record(9_999, 7, "2024-06-02", 6.0))
    )
    deliver("click_event", make_click("10", "2024-06-01 17:30", "to_cart"))
    assert collect_tuples(match_table.catch_up(feed).groupBy("cart_count").count()) == [
        (0, 1_999),
        (1, 1),
    ]
    assert collect_tuples(current_prices_df.groupBy("web_price").count()) == [
        (5.0, 1_999),
        (6.0, 1),
    ]
    assert (
        sum(
            count
            for path, count in count_rows_per_file(output).items()
            if path not in existing_files
        )
        == 4
    )


def test_late_cart_event_rewrites_only_matching_sales(one_item, deliver, tmp_path):
    table = LiveCartMatches(one_item, str(tmp_path))
    earlier_sale = make_sale(1, 1, "2024-06-01 09:10")
    later_sale = make_sale(2, 1, "2024-06-01 09:50")
    feed = table.feed_of(
        deliver("order_event", earlier_sale, later_sale, later_sale),
        deliver("click_event"),
    )
    assert collect_tuples(table.catch_up(feed), "event_id", "cart_count") == [
        (1, 0),
        (2, 0),
    ]
    deliver("click_event", make_click("10", "2024-06-01 09:30", "to_cart"))
    assert collect_tuples(table.catch_up(feed), "event_id", "cart_count") == [
        (1, 0),
        (2, 1),
    ]
    assert sum(count_rows_per_file(Path(table.matches.path)).values()) == 3
