"""Test that unigram scores are exact and that the context mixer learns a valid distribution."""

import math
import random
import time
import zlib
from collections import Counter
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from pyspark import SparkFiles
from pyspark.sql.functions import col, lit, median

from tests.comparison import collect_tuples
from tests.llm.corpora import (
    Rows,
    make_docs_df,
    assign_doc_ids,
    make_edge_case_rows,
    prose,
    rank,
    read_document_rows,
    split_words,
)
from tillcast.llm import context_mixing, context_shards, unigram
from tillcast.llm.bit_mixer import Mixer
from tillcast.llm.context_mixing import train_context_mixer
from tillcast.llm.queries import language_model_scores
from tillcast.llm.texts import Texts
from tillcast.llm.unigram import unigram_scores
from tillcast.storage.workspace import in_waves

SMALL_SLOT_BITS = (10, 12, 14, 14)


def assert_matches_reference_unigram(
    scores_df, score_col: str, rows: Rows, train_rows: Rows
) -> None:
    counts = Counter(
        token for _, text in train_rows for token in [*split_words(text), "end"]
    )
    total, expected = counts.total(), []
    for doc_id, text in rows:
        freqs = [counts[token] for token in [*split_words(text), "end"]]
        log_prob = sum(
            math.log10((count + 1) / (total + len(counts) + 1)) for count in freqs
        )
        expected.append(
            (rank(doc_id), len(freqs), sum(map(bool, freqs)), total, log_prob)
        )
    actual = scores_df.select(
        "doc_id", "n_tokens", "n_known", "train_tokens", score_col
    ).collect()
    np.testing.assert_allclose(
        sorted((rank(doc_id), *rest) for doc_id, *rest in actual),
        sorted(expected),
        rtol=1e-9,
    )


@pytest.fixture(scope="module")
def model(spark):
    return train_context_mixer(
        make_docs_df(spark, assign_doc_ids(map(prose, range(100, 400)))),
        SMALL_SLOT_BITS,
    )


def test_unigram_scores_match_reference_on_edge_cases(spark, monkeypatch):
    monkeypatch.setattr(unigram, "BLOCK_BYTES", 100)
    rows = make_edge_case_rows()
    scores_df = unigram_scores(make_docs_df(spark, rows), col("doc_id") % 2 != 0)
    assert_matches_reference_unigram(
        scores_df, "log10_probability", rows, [row for row in rows if (row[0] or 0) % 2]
    )
    assert_matches_reference_unigram(
        unigram_scores(make_docs_df(spark, rows), lit(False)),
        "log10_probability",
        rows,
        [],
    )


def test_report_excludes_held_out_documents_from_training(spark, small_shop):
    rows = read_document_rows(small_shop)
    report_df = language_model_scores(spark, small_shop)
    train_rows = [row for row in rows if zlib.crc32(str(row[0]).encode()) % 7 != 2]
    assert_matches_reference_unigram(report_df, "base_score", rows, train_rows)
    assert report_df.filter("NOT held_out").count() == len(train_rows)
    expected_df = train_context_mixer(
        make_docs_df(spark, train_rows, partitions=2)
    ).score(make_docs_df(spark, rows))
    np.testing.assert_allclose(
        collect_tuples(report_df, "doc_id", "score"),
        collect_tuples(expected_df, "doc_id", "log10_probability"),
    )
    assert (
        1 < report_df.filter("held_out").agg(median("bits_per_byte")).first()[0] < 3.2
    )


def test_code_length_is_near_entropy_for_unseen_text_and_higher_for_noise(spark, model):
    text = prose(1, 3_000)
    shuffled = "".join(random.Random(1).sample(text, len(text)))
    (_, text_bits), (_, noise_bits) = collect_tuples(
        model.score(make_docs_df(spark, assign_doc_ids([text, shuffled]))),
        "doc_id",
        "bits",
    )
    entropy = 3_000 * (math.log2(3) + 2 * math.log2(16))
    assert 0.98 * entropy < text_bits < 1.15 * entropy
    assert noise_bits > 2 * text_bits


def test_text_probabilities_sum_to_one(spark):
    model = train_context_mixer(
        make_docs_df(spark, assign_doc_ids(["", "a", "b", "ab"] * 500)), SMALL_SLOT_BITS
    )
    alphabet = [bytes([byte]) for byte in range(255)]
    texts = [
        b"",
        *alphabet,
        *(first + second for first in (b"a", b"b") for second in alphabet),
    ]
    total = np.exp2(
        -Mixer(model.logits.value).code_lengths(Texts.of(pa.array(texts)))
    ).sum()
    assert 0.99 < total <= 1


def test_mixer_adapts_within_but_not_across_texts(model):
    mixer = Mixer(model.logits.value)
    text = "bade " * 200
    first_bits, doubled_bits, repeat_bits = mixer.code_lengths(
        Texts.of(pa.array([text, text * 2, text]))
    )
    assert doubled_bits - first_bits < 0.8 * first_bits
    assert (
        first_bits == repeat_bits == mixer.code_lengths(Texts.of(pa.array([text])))[0]
    )


def test_tables_grow_with_corpus_and_are_sharded_above_broadcast_limit(
    spark, monkeypatch
):
    small_df, large_df = (
        make_docs_df(spark, assign_doc_ids(map(prose, range(count))))
        for count in (3, 300)
    )
    small_table, large_table = (
        train_context_mixer(docs).logits.value[-1] for docs in (small_df, large_df)
    )
    assert len(large_table) >= 16 * len(small_table)
    monkeypatch.setattr(
        context_mixing, "BROADCAST_SLOT_BITS", len(small_table).bit_length()
    )
    model = train_context_mixer(large_df)
    assert model.logits.value[0] is not None and model.logits.value[-1] is None
    assert all(0 < row.bits_per_byte < 3 for row in model.score(small_df).collect())


def test_sharded_scores_match_collision_free_hash_tables(spark, monkeypatch):
    monkeypatch.setattr(context_shards, "BLOCK_BYTES", 2_000)
    train_df = make_docs_df(
        spark, assign_doc_ids(["ab cd ab", "ab ce", "é b"] * 5 + ["once"])
    )
    docs = make_docs_df(
        spark, assign_doc_ids(["ab cd " * 900, "ab ce", "ab ce", "once", "é", "", None])
    )
    sharded_scores, broadcast_scores = (
        collect_tuples(
            train_context_mixer(train_df, [bits] * 4).score(docs), "doc_id", "bits"
        )
        for bits in (None, 18)
    )
    np.testing.assert_allclose(sharded_scores, broadcast_scores, rtol=1e-9)


def test_batched_shard_processing_cleans_up_shuffle_files(spark, monkeypatch):
    def list_shuffle_files() -> set[Path]:
        return set(
            Path(SparkFiles.getRootDirectory())
            .parents[1]
            .glob("blockmgr-*/*/shuffle_*")
        )

    def in_waves_spy(parts):
        initial_files = list_shuffle_files()
        result = in_waves(parts)
        deadline = time.monotonic() + 10
        while (
            leaked_files := list_shuffle_files() - initial_files
        ) and time.monotonic() < deadline:
            time.sleep(0.1)
        calls.append((len(parts) > 1, leaked_files))
        return result

    docs = make_docs_df(spark, assign_doc_ids(map(prose, range(20))))
    calls = []
    unbatched_scores = collect_tuples(
        train_context_mixer(docs, [None] * 4).score(docs), "doc_id", "bits"
    )
    monkeypatch.setattr(context_shards, "BLOCK_BYTES", 50)
    monkeypatch.setattr(context_shards, "in_waves", in_waves_spy)
    batched_scores = collect_tuples(
        train_context_mixer(docs, [None] * 4).score(docs), "doc_id", "bits"
    )
    np.testing.assert_allclose(batched_scores, unbatched_scores, rtol=1e-9)
    assert calls == [(True, set())] * 2


def test_empty_shards_score_edge_cases_at_eight_bits_per_byte(spark):
    model = train_context_mixer(make_docs_df(spark, [(1, "")]), [None] * 4)
    scores_df = model.score(make_docs_df(spark, make_edge_case_rows()))
    assert collect_tuples(scores_df, "bits_per_byte") == [(8.0,)] * len(
        make_edge_case_rows()
    )


def test_sharded_model_returns_no_rows_for_empty_input(spark):
    model = train_context_mixer(
        make_docs_df(spark, assign_doc_ids(["ab"] * 3)), [None] * 4
    )
    assert model.score(make_docs_df(spark, [])).collect() == []


def test_edge_case_scores_are_finite(spark, model):
    scores = model.score(make_docs_df(spark, make_edge_case_rows())).collect()
    assert len(scores) == len(make_edge_case_rows())
    assert all(
        -math.inf < row.log10_probability < 0 < row.bits_per_byte for row in scores
    )


def test_untrained_model_scores_eight_bits_per_byte(spark):
    empty_df = make_docs_df(spark, [])
    model = train_context_mixer(empty_df, SMALL_SLOT_BITS)
    assert collect_tuples(
        model.score(make_docs_df(spark, [(1, "any text")])), "bits_per_byte"
    ) == [(8.0,)]
    assert (
        model.score(empty_df).collect()
        == unigram_scores(empty_df, lit(True)).collect()
        == []
    )
