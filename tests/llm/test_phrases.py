"""Test that phrase indexing matches the logits of naive per-byte counting with far fewer records."""

from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from tests.comparison import collect_tuples
from tests.llm.corpora import make_docs_df, assign_doc_ids, prose
from tillcast.llm import context_shards
from tillcast.llm.bit_mixer import (
    CONTEXTS,
    WINDOW_BYTES,
    WORD,
    WORD_PAIR,
    bit_logits,
    windows,
)
from tillcast.llm.context_mixing import train_context_mixer
from tillcast.llm.phrases import PhraseIndex, phrase_logits
from tillcast.llm.texts import Texts

# Synthetic texts with NUL bytes and words longer than a window or its history.
EDGE_CASE_TEXTS = [
    "",
    "\0\0\0 \0" * 500,
    "é" * 1_500,
    ("y" * 60 + " ") * 70,
    "z" * WINDOW_BYTES,
]


def make_texts(texts) -> Texts:
    return Texts.of(pa.array(texts))


def get_context_keys(texts: Texts, context: int) -> list[int]:
    return np.concatenate([window.keys(context) for window in windows(texts)]).tolist()


@pytest.mark.parametrize("cuts", [0, 2])
def test_per_byte_logits_match_naive_counting(cuts):
    train_texts = make_texts(
        [*(prose(seed, 500) for seed in range(3)), *EDGE_CASE_TEXTS * 2]
    )
    query_texts = make_texts(
        [prose(2, 500), prose(9, 500), "never seen", *EDGE_CASE_TEXTS]
    )
    contexts, hot_keys = range(len(CONTEXTS)), []
    phrases = PhraseIndex(train_texts, contexts).phrases
    for _ in range(cuts):
        hot_keys, phrases = hot_keys + phrases.contexts[::3].tolist(), phrases.tails()
    train_index, query_index = (
        PhraseIndex(texts, contexts, hot_keys) for texts in (train_texts, query_texts)
    )
    actual = query_index.by_byte(
        phrase_logits(query_index.phrases, train_index.phrases, train_index.counts())
    )
    for context in contexts:
        counts = Counter(
            (bit, key >> bit)
            for key in get_context_keys(train_texts, context)
            for bit in range(8)
        )
        nodes = [
            (bit, key >> bit)
            for key in get_context_keys(query_texts, context)
            for bit in range(7, -1, -1)
        ]
        sibling_counts, node_counts = np.array(
            [(counts[bit, path ^ 1], counts[bit, path]) for bit, path in nodes]
        ).T
        np.testing.assert_array_equal(
            actual[context].view(np.int8), bit_logits(sibling_counts, node_counts)
        )


def test_short_word_pair_uses_one_record():
    words = [f"{number:06}"[::-1] for number in range(250)]
    index = PhraseIndex(make_texts([" ".join(words)]), [WORD_PAIR])
    assert index.counts().tolist() == [1] * len(words)


def test_splitting_hot_context_reduces_bucket_skew_and_preserves_scores(
    spark, monkeypatch
):
    docs = make_docs_df(
        spark, assign_doc_ids([" ".join(map(str, range(10_000, 99_999, 7)))])
    )
    slot_bits = [None if context == WORD else 10 for context in range(len(CONTEXTS))]
    unsplit_model = train_context_mixer(docs, slot_bits)
    monkeypatch.setattr(context_shards, "CROWDING_SAMPLE", 1.0)
    monkeypatch.setattr(context_shards, "BUCKET_RECORDS", 500)
    split_model = train_context_mixer(docs, slot_bits)
    max_size_before, max_size_after = (
        max(collect_tuples(model.shards.counts, "size"))[0]
        for model in (unsplit_model, split_model)
    )
    assert max_size_after < 0.6 * max_size_before
    assert collect_tuples(split_model.score(docs), "bits") == collect_tuples(
        unsplit_model.score(docs), "bits"
    )
