"""Tests comparing the generic operators with brute-force implementations on skewed data."""

import math
import random
import statistics
from collections import Counter
from datetime import datetime, timedelta
from itertools import accumulate

import numpy as np
import pandas as pd
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, lit, spark_partition_id

from tests.comparison import assert_same_rows, collect_tuples
from tillcast.functions.literals import create_local_df
from tillcast.operators import overlap, skew
from tillcast.operators.adjacent import with_next, with_previous
from tillcast.operators.asof import asof_join
from tillcast.operators.correlation import pairwise_correlations
from tillcast.operators.graphs import ancestor_closure, connected_components
from tillcast.operators.medians import medians_from_counts, quantiles_from_counts
from tillcast.operators.nearest import nearest_neighbours
from tillcast.operators.regression import fit_least_absolute_error, fit_ridge_by_group
from tillcast.operators.running import global_running_totals
from tillcast.operators.skew import salted_join


@pytest.fixture
def rng():
    return random.Random(3)


@pytest.fixture(autouse=True)
def narrow_lanes(monkeypatch):
    """Lower the hot key threshold so that small inputs exercise the salted code paths."""
    monkeypatch.setattr(skew, "ROWS_PER_LANE", 4)


@pytest.mark.parametrize("how", ["inner", "left", "left_semi"])
def test_salted_join_matches_unsalted_join(spark, rng, how):
    keys = [rng.choice([1, 1, None, rng.randint(2, 9)]) for _ in range(300)]
    df = create_local_df(
        spark, [(key, n) for n, key in enumerate(keys)], "key int, n int"
    )
    lookup_df = create_local_df(
        spark, [(1, "a"), (1, "b"), (2, "c"), (None, "d")], "key int, tag string"
    )
    joined_df = salted_join(df, lookup_df, ["key"], how)
    assert_same_rows(joined_df, df.join(lookup_df, "key", how))


def test_salted_join_spreads_duplicate_rows_across_partitions(spark, session_settings):
    session_settings({"spark.sql.autoBroadcastJoinThreshold": -1})
    session_settings({"spark.sql.adaptive.enabled": False})
    df = spark.range(0, 3000, numPartitions=40).selectExpr("id < 2990 AS key")
    joined_df = salted_join(df, df.groupBy("key").count(), ["key"], size="count")
    partition_counts = Counter(
        partition_id
        for (partition_id,) in joined_df.select(spark_partition_id()).collect()
    )
    assert partition_counts.total() == 3000
    assert max(partition_counts.values()) < 1500


def test_asof_join_matches_latest_version_at_or_before_each_event(spark, rng):
    def sample_key_and_time():
        time = datetime(1970, 1, 1) + timedelta(minutes=20 * rng.randint(-12, 12))
        time += timedelta(microseconds=rng.choice([0, 0, 1, -1]))
        return rng.choice([1, 1, 2, 3, None]), rng.choice([time] * 9 + [None])

    events = [(n, *sample_key_and_time()) for n in range(300)]
    versions = [(n, *sample_key_and_time()) for n in range(60)]
    joined_df = asof_join(
        create_local_df(spark, events, "event int, key int, time timestamp_ntz"),
        create_local_df(spark, versions, "version int, key int, since timestamp_ntz"),
        key="key",
        event_time="time",
        order=["since", "version"],
    )

    def get_version_asof(key, time):
        candidates = [
            (s, n)
            for n, k, s in versions
            if k and s and time and k == key and s <= time
        ]
        return max(candidates)[1] if candidates else None

    expected = [(event, get_version_asof(key, time)) for event, key, time in events]
    assert collect_tuples(joined_df, "event", "version") == expected


def test_lag_and_lead_within_and_across_days(spark, rng):
    hours = {1: sorted(rng.sample(range(300), 60)), 2: [5, 400], 3: [7]}
    start = datetime(2024, 1, 1)
    df = create_local_df(
        spark,
        [
            (key, hour, start + timedelta(hours=hour))
            for key in hours
            for hour in hours[key]
        ],
        "key int, hour int, time timestamp_ntz",
    )
    df = with_previous(df, "key", "time", "before", col("hour"))
    df = with_next(df, "key", "time", "after", col("hour"))
    assert collect_tuples(df, "key", "hour", "before", "after") == [
        (key, *values)
        for key, series in hours.items()
        for values in zip(
            series, [None, *series[:-1]], [*series[1:], None], strict=True
        )
    ]


NUMBERS = st.floats(-1e300, 1e300, allow_subnormal=False) | st.sampled_from(
    [0.0, 1.0, 1.0001]
)


@settings(max_examples=5, deadline=None, database=None, derandomize=True)
@given(st.lists(st.lists(NUMBERS, min_size=1, max_size=12), min_size=20, max_size=20))
def test_medians_are_exact_for_arbitrary_floats(spark, groups):
    rows = [
        (group_id, value)
        for group_id, values in enumerate(groups)
        for value in (*values, None)
    ]
    counts_df = (
        create_local_df(spark, rows, "at int, value double")
        .groupBy("at", "value")
        .count()
    )
    actual = collect_tuples(medians_from_counts(counts_df, ["at"]))
    assert actual == [
        (group_id, statistics.median(values), len(values))
        for group_id, values in enumerate(groups)
    ]


def test_quantiles_are_upper_bounds_of_equal_frequency_bins(spark):
    rows = [(0, 1.0, 1), (0, 2.0, 1), (0, 3.0, 4), (0, 4.0, 1), (0, 5.0, 1)]
    counts_df = create_local_df(spark, rows, "at int, value double, count bigint")
    actual = collect_tuples(
        quantiles_from_counts(counts_df, ["at"], 4), "value", "share"
    )
    assert actual == [(2.0, 0.125), (3.0, 0.5), (5.0, 0.125)]


def test_global_running_totals_handle_ties_across_blocks(spark, rng):
    rows = sorted((rng.choice([1, 1, 1, rng.randint(2, 50)]), n) for n in range(400))
    df = create_local_df(spark, rng.sample(rows, len(rows)), "units bigint, n int")
    totals_df = global_running_totals(df, ["units", "n"], ["units"])
    *prefix_sums, total = accumulate((units for units, _ in rows), initial=0)
    assert collect_tuples(totals_df) == [
        (*row, prefix, total) for row, prefix in zip(rows, prefix_sums, strict=True)
    ]


def test_connected_components_on_long_chain_and_star_graph(spark, rng):
    chain = rng.sample(range(60), 60)
    edges = [*zip(chain, chain[1:]), *((150, n) for n in range(100, 160)), (200, 200)]
    components_df = connected_components(
        create_local_df(spark, edges * 2, "node bigint, neighbour bigint")
    )
    assert collect_tuples(components_df) == [(n, 0) for n in range(1, 60)] + [
        (n, 100) for n in range(101, 160)
    ]


def test_ancestor_closure_handles_deep_chains_and_cycles(spark):
    parents = [(n, n - 1) for n in range(20)] + [(50, 51), (51, 52), (52, 51)]
    closure_df = ancestor_closure(
        create_local_df(spark, parents, "node int, parent int")
    )
    chain = [(node, ancestor) for node in range(20) for ancestor in range(node + 1)]
    cycle = [(50, 50), (50, 51), (50, 52), (51, 51), (51, 52), (52, 51), (52, 52)]
    assert collect_tuples(closure_df) == chain + cycle


def test_nearest_neighbours_are_exact_with_clusters_duplicates_and_outliers(spark, rng):
    def make_point(n):
        centre, stddev = rng.choice([(0, 3), (0, 3), (2, 1e-3), (-1, 0), (40, 1)])
        group = rng.choice([1] * 60 + [2] * 10 + [3 + n % 5])
        return n, group, rng.gauss(centre, stddev), rng.gauss(centre, stddev)

    queries = [make_point(n) for n in range(200)]
    targets = [make_point(n) for n in range(700)]
    schema = "id bigint, group int, x double, y double"
    dfs = create_local_df(spark, queries, schema), create_local_df(
        spark, targets, schema
    )
    actual = collect_tuples(nearest_neighbours(*dfs, count=5))
    expected = [
        (n, rank, pytest.approx(distance, abs=1e-9))
        for n, group, *coords in queries
        for rank, distance in enumerate(
            sorted(
                math.dist(coords, target[2:])
                for target in targets
                if target[1] == group
            )[:5],
            1,
        )
    ]
    assert [(n, rank, distance) for n, rank, _, distance in actual] == expected
    assert len({(n, neighbour.id) for n, _, neighbour, _ in actual}) == len(actual)


def test_correlations_handle_nulls_large_offsets_and_constants(spark, session_settings):
    session_settings({"spark.sql.execution.arrow.maxRecordsPerBatch": 37})
    noise = np.random.default_rng(1).normal(size=(3, 500))
    pdf = pd.DataFrame({"a": noise[0] + 1e6, "b": noise[0] + noise[1], "constant": 0.1})
    pdf["constant_where_b_is"] = np.where(noise[2] > 0, 0.3, noise[1])
    pdf.loc[noise[2] <= 0, "b"] = np.nan
    df = (
        spark.createDataFrame(pdf)
        .replace(math.nan, None)
        .withColumn("empty", lit(None))
    )
    pdf["empty"] = np.nan
    actual = pairwise_correlations(df, list(pdf)).collect()
    assert len(actual) == 10
    for a, b, pair_count, correlation in actual:
        pairs_pdf = pdf[[a, b]].dropna()
        has_variance = pairs_pdf.nunique().min() > 1
        assert pair_count == len(pairs_pdf)
        assert correlation == (
            pytest.approx(pairs_pdf[a].corr(pairs_pdf[b]), abs=1e-9)
            if has_variance
            else None
        )


@pytest.mark.parametrize("giant", [900, 10**8])
def test_least_absolute_error_is_close_to_brute_force_optimum(spark, rng, giant):
    xs = [rng.randint(0, 30) + rng.choice([0, 0, giant]) for _ in range(60)]
    samples = [
        (x, 2 * x + rng.choice([0, 1, -3, 5, giant]), rng.choice([1, 4, giant]))
        for x in xs
    ]
    df = create_local_df(spark, samples, "x int, y int, count int").selectExpr(
        "*", "x AS again"
    )

    def compute_weighted_mae(intercept, slope):
        x, y, count = np.array(samples).T
        return np.average(abs(y - intercept - slope * x), weights=count)

    candidate_lines = {
        (x, y, (y - v) / (x - u)) for x, y, _ in samples for u, v, _ in samples if x > u
    }
    min_mae = min(
        compute_weighted_mae(y - slope * x, slope) for x, y, slope in candidate_lines
    )
    (intercept, *coefficients), mae = fit_least_absolute_error(df, ["x", "again"], "y")
    assert mae == pytest.approx(compute_weighted_mae(intercept, sum(coefficients)))
    assert mae <= 1.003 * min_mae


def test_least_absolute_error_is_zero_for_exact_fit(spark):
    df = create_local_df(spark, [(1, 0, 2), (5, 0, 1)], "x int, y int, count int")
    assert fit_least_absolute_error(df, ["x"], "y") == ([0.0, 0.0], 0.0)


def test_ridge_regression_is_fitted_per_group(spark):
    samples = [("steep", x, 1 + 3 * x) for x in range(50)] + [("single", 4, 7)]
    df = create_local_df(spark, samples, "kind string, x int, y int")
    weights_df = fit_ridge_by_group(df, "kind", ["x"], "y", ridge=1e-6)
    assert dict(collect_tuples(weights_df, "kind", "weights")) == {
        "steep": pytest.approx([1, 3]),
        "single": pytest.approx([7, 0], abs=1e-6),
    }


@pytest.mark.parametrize("largest_paired", [0, 6, 1_000])
def test_top_k_by_jaccard_is_independent_of_group_size_threshold(
    spark, monkeypatch, largest_paired
):
    monkeypatch.setattr(overlap, "LARGEST_PAIRED_GROUP", largest_paired)
    rng = random.Random(4)
    groups = [
        rng.sample(range(60), size)
        for size in [55, 30, 9, *rng.choices(range(1, 6), k=40)]
    ]
    memberships = {
        m: {g for g, group in enumerate(groups) if m in group} for m in range(60)
    }
    expected = []
    for a in memberships:
        partners = [
            b for b in memberships if b != a and memberships[a] & memberships[b]
        ]
        partners.sort(
            key=lambda b: -len(memberships[a] & memberships[b])
            / len(memberships[a] | memberships[b])
        )
        expected += [
            (a, rank, b, len(memberships[a] & memberships[b]))
            for rank, b in enumerate(partners[:3], 1)
        ]
    df = create_local_df(
        spark,
        [(m, g) for m in memberships for g in memberships[m]] * 2,
        "member long, group long",
    )
    top_k_df = overlap.top_k_by_jaccard(df, 3)
    assert collect_tuples(top_k_df, "member", "rank", "partner", "shared") == expected
