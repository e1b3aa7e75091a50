"""Test that radix partitioning finds the same duplicates as grouping by the full text."""

import pytest
from pyspark.sql.functions import lower

from tests.comparison import assert_same_rows, collect_tuples
from tests.llm.corpora import (
    make_docs_df,
    assign_doc_ids,
    make_edge_case_rows,
    prose,
    query_documents,
)
from tillcast.llm import exact_dedup as radix
from tillcast.llm.exact_dedup import drop_exact_duplicates, find_exact_duplicates
from tillcast.llm.queries import EXACT_DEDUP_SQL, exact_dedup


def test_report_matches_reference_sql(spark, small_shop):
    assert_same_rows(
        exact_dedup(spark, small_shop), query_documents(small_shop, EXACT_DEDUP_SQL)
    )


@pytest.mark.parametrize("bucket_bytes", [1, 3_000, 2**23])
def test_distributed_and_in_task_partitioning_find_same_groups(
    spark, tmp_path, monkeypatch, session_settings, bucket_bytes
):
    monkeypatch.setattr(radix, "LARGEST_BUCKET_BYTES", bucket_bytes)
    monkeypatch.setattr(radix, "MAX_BROADCAST_BYTES", bucket_bytes)
    session_settings({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    prefix = prose(9, 200)
    digit_boundary_texts = [
        "x" * length for length in (31, 32, 32, 33, 543, 544, 544, 545)
    ]
    texts = (
        [prefix] * 30 + [f"{prefix} {n % 20}" for n in range(30)] + digit_boundary_texts
    )
    docs = make_docs_df(spark, assign_doc_ids(texts) + make_edge_case_rows())
    docs.toPandas().astype({"doc_id": "Int64"}).to_parquet(
        tmp_path / "documents.parquet"
    )
    assert_same_rows(
        exact_dedup(spark, tmp_path), query_documents(tmp_path, EXACT_DEDUP_SQL)
    )


def test_keeps_longest_text_and_breaks_ties_by_lowest_id(spark):
    docs = make_docs_df(
        spark,
        [(1, "ab"), (None, "a b"), (3, "a\tb"), (2, "ab\n"), (2, "ab\n"), (4, "aB")],
    )
    deduped_df = drop_exact_duplicates(docs)
    assert deduped_df.columns == docs.columns
    assert collect_tuples(deduped_df, "doc_id", "text", "key") == [
        (2, "ab\n", "own"),
        (4, "aB", "own"),
    ]


def test_supports_custom_normalization(spark):
    groups_df = find_exact_duplicates(
        make_docs_df(spark, assign_doc_ids(["Ab", "aB", "a b"])), lower
    )
    assert collect_tuples(groups_df, "doc_id", "keep_id") == [(0, 0), (1, 0), (2, 2)]


def test_empty_input_returns_no_rows(spark):
    assert drop_exact_duplicates(make_docs_df(spark, [])).collect() == []
