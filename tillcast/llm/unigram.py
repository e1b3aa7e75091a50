"""A baseline unigram language model with add-one smoothing over the full corpus vocabulary.

The vocabulary is never collected or broadcast. Each block of documents looks up the corpus counts
of its own distinct words by 64-bit hash and uses them to score its documents.
"""

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit
from pyspark.sql.pandas.types import from_arrow_schema

from tillcast.llm.arrays import lengths_to_offsets, lengths_to_row_indices, mix64
from tillcast.llm.blocks import (
    bucket_count,
    cogroup_by_block,
    compute_corpus_totals,
    serialize_batch,
    read_totals,
    deserialize_batch,
    write_blocks,
)
from tillcast.llm.corpus import row_key, text_or_empty
from tillcast.llm.texts import Texts
from tillcast.storage.workspace import in_waves

BLOCK_BYTES = 2**22

_WORD_COUNT_DTYPE = np.dtype([("hash", "u8"), ("count", "u4")])
_SUMS_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "key": pa.struct({"id": pa.int64(), "text_hash": pa.int64()}),
        "words": pa.int64(),
        "known": pa.int64(),
        "log_counts": pa.float64(),
    }
)


def unigram_scores(docs_df: DataFrame, is_training: Column) -> DataFrame:
    """Score every row using token counts from the rows where `is_training` is true.

    Text is ASCII-lowercased, split on ASCII whitespace and given one end-of-sequence (EOS) token.
    With N training tokens and vocabulary size V, a count of c has probability (c + 1) / (N + V + 1).

    Returns one row per input row: `doc_id`, `key` (its `row_key`), `n_tokens`, `n_known` (tokens
    with c > 0), `train_tokens` (N) and the text's `log10_probability`. Null text yields only an EOS
    token, and rows are not deduplicated. With no training rows, every probability is 1.
    Other columns are ignored, and an empty input returns no rows.
    """
    input_df = docs_df.select(
        col("doc_id").cast("long"),
        row_key().alias("key"),
        is_training.eqNullSafe(True).alias("is_training"),
        text_or_empty().alias("text"),
    )
    schema = "postings binary, content binary, entries long, words long, ends long"
    blocks_df = write_blocks(input_df, _index_words, schema, BLOCK_BYTES)
    entry_count, word_count, eos_count = (
        blocks_df.groupBy().sum("entries", "words", "ends").fillna(0).first()
    )
    num_buckets = bucket_count(blocks_df, entry_count)
    totals_df = in_waves(
        [
            compute_corpus_totals(
                blocks_df.select("block", "content"),
                _unpack_word_counts,
                _WORD_COUNT_DTYPE,
                num_buckets,
            )
        ]
    )
    vocab_size = (totals_df.agg(F.sum("counted_keys")).first()[0] or 0) + (
        eos_count > 0
    )

    sums_df = cogroup_by_block(
        blocks_df.select("block", "postings"),
        totals_df,
        _sum_counts,
        from_arrow_schema(_SUMS_SCHEMA),
    )
    token_count = col("words") + 1
    log_counts = col("log_counts") + math.log10(eos_count + 1)
    log_denominator = math.log10(word_count + eos_count + vocab_size + 1)
    return sums_df.select(
        "doc_id",
        "key",
        token_count.alias("n_tokens"),
        (col("known") + int(eos_count > 0)).alias("n_known"),
        lit(word_count + eos_count).cast("long").alias("train_tokens"),
        (log_counts - token_count * log_denominator).alias("log10_probability"),
    )


def _index_words(rows: pa.RecordBatch) -> dict:
    """Build a block's vocabulary with training counts, and encode each text as indices into it."""
    words = Texts.of(rows["text"]).lower().words()
    encoded = pa.array(words.hashes()).dictionary_encode()
    hashes = mix64(encoded.dictionary.to_numpy())
    order = np.argsort(hashes)
    ranks = np.empty(len(hashes), np.int32)
    ranks[order] = np.arange(len(order))
    vocab_idx = ranks[encoded.indices.to_numpy()]
    is_training = rows["is_training"].to_numpy(zero_copy_only=False)
    counts = np.bincount(
        vocab_idx[np.repeat(is_training, words.counts)], minlength=len(order)
    )
    postings = pa.ListArray.from_arrays(lengths_to_offsets(words.counts), vocab_idx)
    return {
        "postings": serialize_batch(
            rows.select(["doc_id", "key"]).append_column("places", postings)
        ),
        "content": serialize_batch(
            pa.record_batch({"hash": hashes[order], "count": counts.astype("u4")})
        ),
        "entries": len(order),
        "words": int(counts.sum()),
        "ends": int(is_training.sum()),
    }


def _unpack_word_counts(content: pa.Scalar) -> list[np.ndarray]:
    return [column.to_numpy() for column in deserialize_batch(content).columns]


def _sum_counts(block: pa.Table, answers: pa.Table) -> pa.Table:
    rows = deserialize_batch(block["postings"][0])
    totals = read_totals(answers)
    vocab_idx = rows["places"].flatten().to_numpy()
    word_counts = rows["places"].value_lengths().to_numpy()
    row_idx = lengths_to_row_indices(word_counts)
    known_counts = np.bincount(row_idx[(totals > 0)[vocab_idx]], minlength=len(rows))
    log_counts = np.bincount(row_idx, np.log10(totals + 1)[vocab_idx], len(rows))
    return pa.table(
        [rows["doc_id"], rows["key"], word_counts, known_counts, log_counts],
        schema=_SUMS_SCHEMA,
    )
