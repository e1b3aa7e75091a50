"""Tests that site priors adjust ambiguous document scores in proportion to the site's evidence."""

import random

import pytest
from pyspark.sql.functions import col

from tests.comparison import collect_tuples
from tests.llm.corpora import collect_row_counts, make_docs_df, make_edge_case_rows
from tillcast.llm.corpus import read_table
from tillcast.llm.queries import site_quality
from tillcast.llm.site_quality import score_quality, extract_url_levels

LABEL_SCHEMA = "doc_id long, quality int"


def score_unlabelled_docs(
    spark, labels_by_site: dict[str, list[int]]
) -> dict[str, float]:
    """Score one unlabelled document per site. Texts are identical to isolate the site effect."""
    rows = [
        (site, label)
        for site, labels in labels_by_site.items()
        for label in [*labels, None]
    ]
    docs = [
        (n, "same text", f"https://{site}/page") for n, (site, _) in enumerate(rows)
    ]
    docs = spark.createDataFrame(docs, "doc_id long, text string, url string")
    labels = spark.createDataFrame(
        [(n, label) for n, (_, label) in enumerate(rows)], LABEL_SCHEMA
    )
    scores = collect_tuples(
        score_quality(docs, labels, extract_url_levels(col("url"))), "doc_id", "score"
    )
    return {rows[n][0]: score for n, score in scores if rows[n][1] is None}


def test_held_out_error_rates_are_within_bounds(spark, medium_shop):
    predictions_df = site_quality(spark, medium_shop).join(
        read_table(spark, medium_shop, "labels"), "doc_id"
    )
    confusion_matrix = collect_row_counts(
        predictions_df.filter("held_out"), ["quality", "kept"]
    )
    assert confusion_matrix[1, False] <= 0.03 * confusion_matrix[1, True]
    assert confusion_matrix[0, True] <= 0.2 * confusion_matrix[0, False]


def test_sparse_site_scores_shrink_towards_parent(spark):
    labels_by_site = {
        f"h{n}.example/a": [1] * (10 + 2 * n) + [0] * (30 - 2 * n) for n in range(11)
    }
    labels_by_site |= {
        "bad.example/a": [0] * 60,
        "sparse.example/a": [0],
        "new.example/a": [],
    }
    labels_by_site |= {
        "good.example/a": [1] * 100,
        "good.example/spam": [0] * 20,
        "good.example/new": [],
    }
    scores = score_unlabelled_docs(spark, labels_by_site)
    assert (
        scores["bad.example/a"]
        < 0.1
        < 0.3
        < scores["sparse.example/a"]
        < scores["new.example/a"]
    )
    assert scores["new.example/a"] == pytest.approx(0.515, abs=0.01)
    assert (
        scores["good.example/spam"]
        < 0.5
        < 0.7
        < scores["good.example/new"]
        < scores["good.example/a"]
    )


def test_pools_sites_that_differ_only_by_sampling_noise(spark):
    rng = random.Random(3)
    labels_by_site = {f"h{n}.example/a": rng.choices([0, 1], k=10) for n in range(200)}
    scores = score_unlabelled_docs(spark, labels_by_site).values()
    assert max(scores) - min(scores) < 0.2


def test_extracts_host_and_first_path_segment(spark):
    urls_df = spark.createDataFrame(
        [("http://WWW.A.example/x/y?z",), ("no link",), (None,)], "url string"
    )
    levels = urls_df.select(extract_url_levels(col("url"))).collect()
    assert list(map(tuple, levels)) == [("a.example", "x"), (None, None), (None, None)]


def test_scores_each_row_once_with_edge_case_rows_and_labels(spark):
    docs_df = make_docs_df(spark, make_edge_case_rows())
    levels = [col("source"), col("host")]
    labels_df = spark.createDataFrame(
        [(1005, 1), (1005, 0), (1009, 0), (None, 1), (1004, None)], LABEL_SCHEMA
    )
    scored_df = score_quality(docs_df, labels_df, levels)
    assert collect_row_counts(
        scored_df.filter("score BETWEEN 0 AND 1"), ["doc_id"]
    ) == collect_row_counts(docs_df, ["doc_id"])
    assert set(
        collect_tuples(
            score_quality(docs_df, labels_df.limit(0), levels), "score", "kept"
        )
    ) == {(0.5, True)}
    assert score_quality(docs_df.limit(0), labels_df, levels).collect() == []
