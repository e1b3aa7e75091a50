"""Test document chunking, packing validity and packing efficiency against sequential best-fit."""

import random
import zlib
from bisect import bisect_left, insort
from collections import Counter

import numpy as np
import pytest

from tests.comparison import collect_tuples
from tests.llm.corpora import (
    Rows,
    collect_row_counts,
    make_docs_df,
    assign_doc_ids,
    make_edge_case_rows,
    read_document_rows,
)
from tillcast.llm.packing import assemble_sequences, chunk_documents, pack_best_fit
from tillcast.llm.queries import best_fit_packing


def reference_chunks(
    rows: Rows, reference_tokenizer, capacity: int = 2048
) -> list[tuple]:
    chunks = []
    for doc_id, text in rows:
        ids = np.array([*reference_tokenizer.encode(text or "").ids, 0], "<u4")
        for chunk_index, stop in enumerate(range(len(ids), 0, -capacity)[::-1]):
            start = max(stop - capacity, 0)
            chunks.append(
                (doc_id, chunk_index, start, stop - start, ids[start:stop].tobytes())
            )
    return chunks


def best_fit_decreasing(lengths: list[int], capacity: int) -> int:
    free_space = []
    for length in sorted(lengths, reverse=True):
        i = bisect_left(free_space, length)
        insort(
            free_space,
            (free_space.pop(i) if i < len(free_space) else capacity) - length,
        )
    return len(free_space)


def count_valid_sequences(packed_df, capacity: int) -> int:
    sequence_lengths = Counter()
    for sequence_id, offset, length in collect_tuples(
        packed_df, "sequence_id", "offset", "length"
    ):
        assert offset == sequence_lengths[sequence_id]
        sequence_lengths[sequence_id] += length
    assert max(sequence_lengths.values()) <= capacity
    return len(sequence_lengths)


def make_lengths_df(spark, lengths):
    return spark.createDataFrame(
        [(n, "own", "own") for n in lengths],
        "length long, number string, offset string",
    )


def test_only_first_chunk_of_long_document_is_partial(spark, tokenizer, library):
    rows = (
        assign_doc_ids(" a" * count for count in (2046, 2047, 2048, 4095))
        + make_edge_case_rows()
    )
    chunks_df = chunk_documents(make_docs_df(spark, rows), tokenizer)
    assert collect_row_counts(chunks_df, chunks_df.columns) == Counter(
        reference_chunks(rows, library)
    )


def test_assigns_each_chunk_to_best_fitting_sequence(spark):
    packed_df = pack_best_fit(make_lengths_df(spark, [60, 70, 80, 19, 28, 40]), 100)
    seq_ids = dict(collect_tuples(packed_df, "length", "sequence_id"))
    assert (seq_ids[40], seq_ids[28], seq_ids[19]) == (
        seq_ids[60],
        seq_ids[70],
        seq_ids[80],
    )


@pytest.mark.parametrize("shortest, longest", [(1, 1), (1, 30), (40, 90), (1, 200)])
def test_packing_is_within_one_percent_of_sequential_best_fit(spark, shortest, longest):
    lengths = random.Random(longest).choices(range(shortest, longest + 1), k=3_000)
    packed_df = pack_best_fit(make_lengths_df(spark, lengths), 200)
    assert collect_row_counts(packed_df, ["length", "number"]) == Counter(
        (length, "own") for length in lengths
    )
    assert count_valid_sequences(packed_df, 200) <= 1.01 * best_fit_decreasing(
        lengths, 200
    )


def test_report_packs_every_chunk(spark, small_shop, library):
    report_df = best_fit_packing(spark, small_shop)
    chunks = reference_chunks(read_document_rows(small_shop), library)
    assert collect_row_counts(report_df, report_df.columns[:5]) == Counter(
        (*c[:4], zlib.crc32(c[4])) for c in chunks
    )
    assert count_valid_sequences(report_df, 2048) <= 1 + best_fit_decreasing(
        [c[3] for c in chunks], 2048
    )


def test_assembles_chunks_in_offset_order(spark, tokenizer, library):
    packed_df = pack_best_fit(
        chunk_documents(
            make_docs_df(spark, assign_doc_ids(["one", "two three"])), tokenizer
        )
    )
    (sequence,) = assemble_sequences(packed_df).collect()
    assert (
        library.decode(np.frombuffer(sequence.ids, "<u4").tolist()) == "two three!one!"
    )
    assert (sequence.doc_ids, sequence.offsets) == ([1, 0], [0, 3])


def test_handles_empty_input_and_invalid_lengths(spark):
    assert pack_best_fit(make_lengths_df(spark, [])).collect() == []
    assert collect_tuples(
        pack_best_fit(make_lengths_df(spark, [None, 0])), "sequence_id"
    ) == [(None,), (None,)]
    with pytest.raises(ValueError, match="longer than the capacity"):
        pack_best_fit(make_lengths_df(spark, [5, 2049]))
