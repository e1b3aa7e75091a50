"""Test BPE encoding and decoding against the Hugging Face `tokenizers` library."""

import os
from collections import Counter
from hashlib import sha256
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col

from tests.llm.corpora import (
    collect_row_counts,
    make_docs_df,
    make_edge_case_rows,
    read_document_rows,
)
from tillcast.llm.bpe import DEFAULT_VOCABULARY, Codec, read_vocabulary
from tillcast.llm.merge_trees import MergeTable, merge_pieces
from tillcast.llm.queries import bpe_round_trip

TEXT_FRAGMENTS = [
    *" \n\t'stdmAé1²! 　\x85\x1c\x00😀́",
    "re",
    "ll",
    "ve",
    "<|endoftext|>",
    "<|",
]
TEXTS = st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=14).map("".join) | st.text(
    max_size=40
)


def pack_token_ids(ids: list[int]) -> bytes:
    return np.array(ids, "<u4").tobytes()


@pytest.fixture(scope="module")
def codec() -> Codec:
    return Codec(
        **read_vocabulary(Path(os.environ["TOKENIZER_DIR"]) / DEFAULT_VOCABULARY)
    )


@settings(deadline=None, max_examples=300)
@given(st.lists(TEXTS, min_size=1, max_size=8))
def test_batch_encoding_matches_reference_tokenizer(codec, library, texts):
    ids = codec.encode(pa.array(texts))
    assert ids.to_pylist() == [
        pack_token_ids(library.encode(text).ids) for text in texts
    ]
    assert codec.decode(ids).to_pylist() == [text.encode() for text in texts]


@pytest.mark.parametrize("length", [1, 2, 3, 7, 8, 511, 512, 513, 2001])
def test_identical_pairs_merge_left_to_right(length):
    table = MergeTable.of([(0, 0, 1), (1, 1, 2)])
    ids, offsets = merge_pieces(np.zeros(length, int), np.array([0, length]), table)
    assert ids.tolist() == [2] * (length // 4) + [1] * (length % 4 // 2) + [0] * (
        length % 2
    )
    assert offsets.tolist() == [0, len(ids)]


def test_round_trip_handles_edge_cases(spark, tokenizer, library):
    rows = make_edge_case_rows()
    encoded_df = make_docs_df(spark, rows).select(
        "doc_id", tokenizer.encode(col("text")).alias("ids")
    )
    decoded_df = encoded_df.withColumn("decoded", tokenizer.decode(col("ids")))
    assert collect_row_counts(decoded_df, decoded_df.columns) == Counter(
        (doc_id, pack_token_ids(library.encode(text or "").ids), text or "")
        for doc_id, text in rows
    )
    assert (
        make_docs_df(spark, []).select(tokenizer.round_trip(col("text"))).collect()
        == []
    )


def test_decoding_invalid_utf8_and_unknown_ids_matches_reference(
    spark, tokenizer, library
):
    cases = [
        library.encode("a😀b").ids[:-2],
        library.encode("日本").ids[1:],
        [50256, 99_999, 0],
        [],
    ]
    df = spark.createDataFrame([(pack_token_ids(ids),) for ids in cases], "ids binary")
    decoded = [row[0] for row in df.select(tokenizer.decode(col("ids"))).collect()]
    assert decoded == [library.decode(ids, skip_special_tokens=False) for ids in cases]


def test_rejects_non_byte_level_vocabulary():
    with pytest.raises(ValueError, match="byte-level"):
        read_vocabulary(Path(os.environ["TOKENIZER_DIR"]) / "word_bpe_49k.json")


def test_report_hashes_token_ids_and_decoded_text(spark, small_shop, library):
    report_df = bpe_round_trip(spark, small_shop)
    expected = Counter()
    for doc_id, text in read_document_rows(small_shop):
        ids = library.encode(text).ids
        digests = (
            sha256(data).hexdigest() for data in (pack_token_ids(ids), text.encode())
        )
        expected[(doc_id, len(ids), *digests)] += 1
    assert collect_row_counts(report_df, report_df.columns) == expected
