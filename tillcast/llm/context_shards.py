"""Distributed, bucketed counts for context tables that are too large to broadcast.

Counts are keyed by phrase (see `phrases`), so unrelated contexts do not share a slot, and the
bucket count grows with the corpus. Each block of texts looks up the logits of its distinct phrases.

Phrases and their logits are several times the size of the text, so they are shuffled in sequential
waves, each of which releases its shuffle files. A training wave covers one context type, and a
scoring wave covers a range of blocks.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, octet_length, sha2, unhex

from tillcast.llm.arrays import lengths_to_offsets, reduce_over_runs, run_start_mask
from tillcast.llm.bit_mixer import BYTE_CONTEXTS, WORD_CONTEXTS, Mixer
from tillcast.llm.blocks import (
    BUCKET_RECORDS,
    CELL_SCHEMA,
    bucket_count,
    cogroup_by_block,
    apply_by_target,
    serialize_batch,
    deserialize_batch,
    write_blocks,
)
from tillcast.llm.corpus import row_struct, text_or_empty
from tillcast.llm.phrases import PhraseIndex, Phrases, phrase_logits
from tillcast.llm.texts import Texts, iter_text_blocks
from tillcast.operators.skew import salted_join, hash_repartition
from tillcast.storage.workspace import as_table, in_waves, scratch_tables

BLOCK_BYTES = 2**21
SCORING_WAVES = 4
# Use fewer waves for a small corpus, so that each wave keeps all cores busy.
WAVE_BLOCKS_PER_CORE = 2
# Approximate bytes of training text per record shuffled to the buckets in one wave.
BYTES_PER_RECORD = 6
# Fraction of texts sampled to detect skewed contexts. Does not affect scores.
CROWDING_SAMPLE = 1 / 256


@dataclass(frozen=True)
class ContextShards:
    """Phrase `counts` for the given `contexts`, stored by bucket as `CELL_SCHEMA` rows.

    `crowded` holds the skewed contexts. Their phrases would overload a bucket, so they are split
    after the first byte.
    """

    counts: DataFrame
    buckets: int
    contexts: Sequence[int]
    crowded: pa.Array

    @classmethod
    def of(cls, texts: DataFrame, contexts: Sequence[int]) -> "ContextShards":
        total_bytes = texts.agg(F.sum(octet_length("text"))).first()[0] or 0
        num_buckets = bucket_count(texts, total_bytes // BYTES_PER_RECORD)
        skewed = _find_skewed_contexts(texts, contexts)

        def count_phrases(
            context_ids: list[int], batches: Iterator[pa.RecordBatch]
        ) -> Iterator[pa.RecordBatch]:
            for block in iter_text_blocks(batches, 2 * BLOCK_BYTES):
                index = PhraseIndex(Texts.of(block["text"]), context_ids, skewed)
                yield from _encode_buckets(
                    index.phrases, num_buckets, index.counts()
                ).to_batches()

        def merge_counts(bucket: pa.Table) -> pa.Table:
            *phrases, counts = _decode_buckets(bucket, columns=3)
            phrases, phrase_ids = Phrases(*phrases).ranked()
            totals = np.bincount(phrase_ids, counts.view(np.int64)).astype(np.int64)
            # One occurrence is discounted, so a context seen once has the logits of an unseen one.
            occurrences = reduce_over_runs(
                np.add, abs(totals), run_start_mask(phrases.contexts)
            )
            retained_ids = np.flatnonzero((occurrences > 1) & (totals != 0))
            return _encode_buckets(
                phrases.take(retained_ids), num_buckets, totals[retained_ids]
            )

        context_groups = (
            sorted({*contexts} & {*group}) for group in (WORD_CONTEXTS, BYTE_CONTEXTS)
        )
        waves = (
            texts.mapInArrow(partial(count_phrases, ids), CELL_SCHEMA)
            for ids in context_groups
            if ids
        )
        counts = in_waves(
            [apply_by_target(cells, merge_counts, CELL_SCHEMA) for cells in waves]
        )
        return cls(counts, num_buckets, contexts, skewed)

    def with_bits(self, docs: DataFrame, logits: Broadcast) -> DataFrame:
        """Add each text's code length as `bits`, using broadcast `logits` for unsharded contexts."""
        digest = unhex(sha2(text_or_empty(), 256)).alias("digest")
        texts = docs.select(digest, text_or_empty().alias("text"))
        with scratch_tables(docs.sparkSession) as store:
            blocks = write_blocks(
                texts,
                lambda rows: {"content": serialize_batch(rows)},
                "content binary",
                BLOCK_BYTES,
                store,
            )
            scores = in_waves(
                [self._coded(wave, logits) for wave in _split_into_waves(blocks)]
            )
        scores = as_table(
            scores.groupBy("digest").agg(
                F.min("bits").alias("bits"), count("*").alias("copies")
            )
        )
        rows = docs.select(row_struct(docs), digest)
        rows = salted_join(rows, scores, ["digest"], size="copies", deal_by=["digest"])
        scored_row = F.col("row").withField("bits", F.col("bits"))
        return rows.select(scored_row.alias("row")).select("row.*")

    def _coded(self, blocks: DataFrame, logits: Broadcast) -> DataFrame:
        """Return the `digest` and `bits` of each text in the given blocks."""
        num_buckets = self.buckets
        contexts = self.contexts
        skewed = self.crowded

        def build_requests(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for block_id, content in zip(batch["block"], batch["content"]):
                    index = PhraseIndex(
                        Texts.of(deserialize_batch(content)["text"]), contexts, skewed
                    )
                    cells = _encode_buckets(index.phrases, num_buckets)
                    cells = cells.append_column(
                        "block", pa.repeat(block_id, len(cells))
                    )
                    yield from cells.to_batches()

        def score_block(block: pa.Table, responses: pa.Table) -> pa.Table:
            rows = deserialize_batch(block["content"][0])
            texts = Texts.of(rows["text"])
            index = PhraseIndex(texts, contexts, skewed)
            shard_logits = index.by_byte(
                np.concatenate(_decompress_cells(responses.sort_by("bucket"))).view(
                    "u8"
                )
            )
            bits = Mixer(logits.value).code_lengths(texts, shard_logits)
            return pa.table({"digest": rows["digest"], "bits": bits})

        requests = hash_repartition(
            blocks.mapInArrow(build_requests, f"{CELL_SCHEMA}, block long"), "target"
        )
        responses = (
            requests.groupBy("target")
            .cogroup(hash_repartition(self.counts, "target").groupBy("target"))
            .applyInArrow(_lookup_bucket_logits, f"{CELL_SCHEMA}, bucket long")
        )
        return cogroup_by_block(
            blocks, responses, score_block, "digest binary, bits double"
        )


def _split_into_waves(blocks: DataFrame) -> list[DataFrame]:
    block_ids = sorted(row.block for row in blocks.select("block").collect())
    num_cores = blocks.sparkSession.sparkContext.defaultParallelism
    num_waves = min(SCORING_WAVES, len(block_ids) // (WAVE_BLOCKS_PER_CORE * num_cores))
    if num_waves < 2:
        return [blocks]
    id_ranges = (
        chunk[[0, -1]].tolist() for chunk in np.array_split(block_ids, num_waves)
    )
    return [
        blocks.filter(F.col("block").between(first, last)) for first, last in id_ranges
    ]


def _find_skewed_contexts(texts: DataFrame, contexts: Sequence[int]) -> pa.Array:
    """Return the hashes of contexts estimated to start enough phrases to fill a bucket."""

    def emit_context_hashes(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for block in iter_text_blocks(batches, BLOCK_BYTES):
            phrases = PhraseIndex(Texts.of(block["text"]), contexts).phrases
            while len(multibyte_ids := np.flatnonzero(phrases.lengths > 1)):
                yield pa.record_batch(
                    {"context": phrases.contexts[multibyte_ids].view(np.int64)}
                )
                phrases = phrases.take(multibyte_ids).tails()

    sampled = texts.sample(CROWDING_SAMPLE, seed=0).mapInArrow(
        emit_context_hashes, "context long"
    )
    is_skewed = F.col("count") > BUCKET_RECORDS * CROWDING_SAMPLE
    skewed = sampled.groupBy("context").count().filter(is_skewed).collect()
    return pa.array([row.context for row in skewed], pa.int64()).view(pa.uint64())


def _encode_buckets(
    phrases: Phrases, num_buckets: int, *counts: np.ndarray
) -> pa.Table:
    """Encode phrases as one `CELL_SCHEMA` row per bucket. The input must be sorted by bucket.

    Context hashes are delta-encoded, and each cell is byte-transposed: the first byte of every
    record, then the second, and so on. This makes all but the random hash bits compressible.
    """
    targets = phrases.buckets(num_buckets)
    starts = np.flatnonzero(run_start_mask(targets))
    deltas = np.diff(phrases.contexts, prepend=np.uint64(0))
    deltas[starts] = phrases.contexts[starts]
    records = np.column_stack(
        [deltas, phrases.spellings, *(col.view("u8") for col in counts)]
    )
    byte_planes = records.view(np.uint8).T
    offsets = [*starts.tolist(), len(targets)]
    return _compress_cells(
        targets[starts], [byte_planes[:, a:b].copy() for a, b in pairwise(offsets)]
    )


def _decode_buckets(cells: pa.Table, columns: int) -> list[np.ndarray]:
    """Decode rows from `_encode_buckets` into context hashes, phrase bytes and any counts."""
    offsets = _record_offsets(cells, columns)
    records = np.empty((offsets[-1], columns), np.uint64)
    for byte_planes, (a, b) in zip(
        _decompress_cells(cells), pairwise(offsets.tolist())
    ):
        records[a:b].view(np.uint8)[:] = byte_planes.reshape(-1, b - a).T
    deltas, *other_columns = records.T
    prefix_sums = np.cumsum(deltas)
    cell_bases = prefix_sums[offsets[:-1]] - deltas[offsets[:-1]]
    return [prefix_sums - np.repeat(cell_bases, np.diff(offsets)), *other_columns]


def _record_offsets(cells: pa.Table, columns: int) -> np.ndarray:
    return lengths_to_offsets(cells["size"].to_numpy() // (8 * columns))


def _compress_cells(targets: np.ndarray, payloads: list[np.ndarray]) -> pa.Table:
    codec = pa.Codec("zstd", 1)
    return pa.table(
        {
            "target": targets.astype(np.int64),
            "size": pa.array([data.nbytes for data in payloads], pa.int64()),
            "cell": pa.array(
                [codec.compress(data, asbytes=True) for data in payloads], "binary"
            ),
        }
    )


def _decompress_cells(cells: pa.Table) -> list[np.ndarray]:
    codec = pa.Codec("zstd")
    rows = zip(cells["cell"].to_pylist(), cells["size"].to_pylist())
    return [
        np.frombuffer(codec.decompress(*row, asbytes=True), np.uint8) for row in rows
    ]


def _lookup_bucket_logits(questions: pa.Table, counted: pa.Table) -> pa.Table:
    """Return per-byte logits for the phrases each block requests from a bucket, in request order."""
    requested = Phrases(*_decode_buckets(questions, columns=2))
    *phrase_columns, counts = _decode_buckets(counted, columns=3)
    logits = phrase_logits(requested, Phrases(*phrase_columns), counts.view(np.int64))
    offsets = lengths_to_offsets(requested.lengths)[
        _record_offsets(questions, columns=2)
    ]
    cells = _compress_cells(
        questions["block"].to_numpy(), [logits[a:b] for a, b in pairwise(offsets)]
    )
    return cells.append_column("bucket", questions["target"])
