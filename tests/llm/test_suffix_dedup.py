"""Tests that sparse suffix-sort deduplication matches a brute-force sliding-window lookup."""

import random
import re
from collections import Counter
from hashlib import sha256

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from tests.llm.corpora import (
    Rows,
    collect_row_counts,
    apply_random_edits,
    make_docs_df,
    assign_doc_ids,
    make_edge_case_rows,
    prose,
    rank,
    read_document_rows,
)
from tillcast.llm import blocks
from tillcast.llm import suffix_dedup as sorting
from tillcast.llm.queries import suffix_dedup
from tillcast.llm.suffix_dedup import remove_repeated_passages
from tillcast.llm.suffixes import multikey_quicksort


def brute_force_dedup(rows: Rows, length: int) -> list[tuple]:
    first_doc_by_window, results = {}, []
    for doc_id, text in sorted(rows, key=lambda row: rank(row[0])):
        data = (text or "").encode()
        removal_mask = bytearray(len(data))
        for offset in range(len(data) - length + 1):
            if (
                first_doc_by_window.setdefault(data[offset : offset + length], doc_id)
                != doc_id
            ):
                removal_mask[offset : offset + length] = b"x" * length
        spans = tuple(run.span() for run in re.finditer(b"x+", removal_mask))
        results.append(
            (
                doc_id,
                len(data),
                spans,
                bytes(b for b, is_removed in zip(data, removal_mask) if not is_removed),
            )
        )
    return results


def assert_matches_brute_force(spark, rows: Rows, length: int) -> None:
    actual = remove_repeated_passages(make_docs_df(spark, rows), length).collect()
    actual = Counter(
        (r.doc_id, r.n_bytes, tuple(map(tuple, r.removed)), r.kept) for r in actual
    )
    assert actual == Counter(brute_force_dedup(rows, length))


def test_handles_edge_case_rows_and_minimum_length_matches(spark):
    passage = "".join(random.Random(1).choices("abcdefgh", k=50))
    texts = [
        f"<{passage}>",
        passage,
        passage[:49],
        f"é{passage[1:]}",
        passage[:25],
        passage[25:],
        "a" * 60,
    ]
    assert_matches_brute_force(spark, assign_doc_ids(texts) + make_edge_case_rows(), 50)


@pytest.mark.parametrize("length", [1, 7, 50])
def test_deduplicates_frequent_passage_across_bucket_boundaries(
    spark, monkeypatch, length
):
    monkeypatch.setattr(blocks, "BUCKET_RECORDS", 2_000 // length)
    monkeypatch.setattr(sorting, "ANCHORS_PER_SAMPLE", 3)
    monkeypatch.setattr(sorting, "BLOCK_BYTES", 5_000)
    rng, passage = random.Random(length), prose(8, 25)
    texts = [
        prose(n, 4) + passage[rng.randrange(30) : -rng.randrange(1, 30)] + prose(-n, 3)
        for n in range(120)
    ]
    texts += [apply_random_edits(prose(9, 60), seed, 3) for seed in range(10)]
    texts += ["".join(rng.choices("\0a", [20, 1], k=120)) for _ in range(15)]
    rng.shuffle(texts)
    assert_matches_brute_force(spark, assign_doc_ids(texts), length)


def test_report_counts_removed_bytes_and_spans(spark, small_shop):
    report_df = suffix_dedup(spark, small_shop)
    assert collect_row_counts(report_df, report_df.columns) == Counter(
        (
            doc_id,
            n_bytes,
            n_bytes - len(retained_bytes),
            len(spans),
            sha256(retained_bytes).hexdigest(),
        )
        for doc_id, n_bytes, spans, retained_bytes in brute_force_dedup(
            read_document_rows(small_shop), 50
        )
    )


@pytest.mark.parametrize("rows", [[], [(1, None), (2, "short")]])
def test_removes_nothing_when_no_document_reaches_minimum_length(spark, rows):
    assert_matches_brute_force(spark, rows, 50)


@given(st.lists(st.lists(st.integers(0, 2), min_size=3, max_size=3)), st.integers(0, 9))
def test_multikey_quicksort_sorts_each_segment(rows, boundary):
    boundary = min(boundary, len(rows))
    order = multikey_quicksort(
        np.array(rows, np.uint64).reshape(-1, 3), np.array([0, boundary])
    )
    assert [rows[i] for i in order] == sorted(rows[:boundary]) + sorted(rows[boundary:])
