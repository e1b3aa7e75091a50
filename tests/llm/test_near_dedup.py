"""Test near-duplicate detection against a brute-force pairwise comparison."""

from collections import Counter
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import col

from tests.comparison import collect_tuples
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
    split_words,
)
from tillcast.llm import near_dedup as tiling
from tillcast.llm.minhash import MinHashScheme
from tillcast.llm.near_dedup import (
    drop_near_duplicates,
    estimate_jaccard_similarity,
    find_near_duplicates,
)
from tillcast.llm.queries import near_dedup
from tillcast.llm.texts import Texts

COLUMNS = ["doc_id", "n_shingles", "component_id"]


def brute_force_components(
    rows: Rows, shingle_size: int, threshold_pct: int
) -> Counter:
    shingle_sets = [
        {
            tuple(words[i : i + shingle_size])
            for i in range(max(len(words) - shingle_size + 1, bool(words)))
        }
        for words in (split_words(text) for _, text in rows)
    ]
    labels = list(range(len(rows)))
    for a, b in combinations(range(len(rows)), 2):
        overlap = len(shingle_sets[a] & shingle_sets[b])
        if overlap and 100 * overlap >= threshold_pct * (
            len(shingle_sets[a]) + len(shingle_sets[b]) - overlap
        ):
            labels = [labels[a] if label == labels[b] else label for label in labels]
    members = {
        label: [
            doc_id for (doc_id, _), doc_label in zip(rows, labels) if doc_label == label
        ]
        for label in labels
    }
    return Counter(
        (doc_id, len(shingles), min(members[label], key=rank))
        for (doc_id, _), shingles, label in zip(rows, shingle_sets, labels)
    )


@pytest.mark.parametrize("tile_bytes", [8_000, 2**20])
def test_components_match_brute_force_near_threshold(spark, monkeypatch, tile_bytes):
    monkeypatch.setattr(tiling, "TILE_SIDE_BYTES", tile_bytes)
    variants = [
        apply_random_edits(prose(11, 150), seed, 1 + seed % 3) for seed in range(90)
    ]
    words = prose(12, 400).split()
    windows = [" ".join(words[start : start + 100]) for start in range(0, 300, 10)]
    rows = (
        assign_doc_ids(variants + windows[::2] + windows[1::2]) + make_edge_case_rows()
    )
    assert collect_row_counts(
        find_near_duplicates(make_docs_df(spark, rows)), COLUMNS
    ) == brute_force_components(rows, 5, 80)


def test_skips_comparing_texts_that_share_only_a_template(spark, monkeypatch):
    monkeypatch.setattr(tiling, "TILE_SIDE_BYTES", 10_000)
    tiled_row_counts = []
    original_tile_links = tiling._tile_links

    def count_tiled_rows(tiles, scheme):
        tiled_row_counts.append(tiles.count())
        return original_tile_links(tiles, scheme)

    monkeypatch.setattr(tiling, "_tile_links", count_tiled_rows)
    texts = [f"{prose(13, 150)} {prose(100 + n, 50)}" for n in range(400)]
    rows = assign_doc_ids(
        [*texts, apply_random_edits(texts[0], 1, 3), apply_random_edits(texts[0], 2, 4)]
    )
    assert collect_row_counts(
        find_near_duplicates(make_docs_df(spark, rows)), COLUMNS
    ) == brute_force_components(rows, 5, 80)
    assert tiled_row_counts[0] < len(rows)


def test_report_uses_three_word_shingles_and_85_percent_threshold(spark, medium_shop):
    report_df = near_dedup(spark, medium_shop)
    assert collect_row_counts(report_df, COLUMNS) == brute_force_components(
        read_document_rows(medium_shop), 3, 85
    )
    assert report_df.filter("kept != (doc_id = component_id)").isEmpty()


def test_deduplicates_pair_exactly_at_threshold(spark):
    rows = [
        (1, "a b c d"),
        (1, "a b c d"),
        (2, "A B C D E"),
        (3, "p q r"),
        (4, "p q r s"),
        (5, None),
        (6, ""),
    ]
    docs = make_docs_df(spark, rows)
    deduped_df = drop_near_duplicates(docs, MinHashScheme(shingle_words=1))
    assert deduped_df.columns == docs.columns
    assert collect_tuples(deduped_df, "doc_id", "text") == [rows[0], *rows[3:]]


@pytest.mark.parametrize("bits", [1, 2, 4, 8])
def test_b_bit_minhash_estimate_is_unbiased(spark, bits):
    scheme = MinHashScheme(shingle_words=1, bits=bits)
    texts = [
        " ".join(f"w{n}" for n in range(start, start + 200))
        for start in range(0, 5_000, 50)
    ]
    signatures = np.array(
        scheme.sketch(Texts.of(pa.array(texts))).field("signature").to_pylist()
    )
    overlap_estimates = scheme.estimate(
        scheme.count_differing(signatures[1:], signatures[:-1])
    )
    disjoint_estimates = scheme.estimate(
        scheme.count_differing(signatures[4:], signatures[:-4])
    )
    assert (overlap_estimates.mean(), disjoint_estimates.mean()) == pytest.approx(
        (150 / 250, 0), abs=0.02
    )
    pair_df = spark.createDataFrame(
        [signatures[:2].tolist()], "a array<long>, b array<long>"
    )
    assert (
        pair_df.select(estimate_jaccard_similarity(col("a"), col("b"), scheme)).first()[
            0
        ]
        == overlap_estimates[0]
    )


def test_empty_input_returns_no_rows(spark):
    assert drop_near_duplicates(make_docs_df(spark, [])).collect() == []
