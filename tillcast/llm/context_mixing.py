"""A byte-level language model using online logistic context mixing, trained on a whole corpus.

Training counts every byte under every context (see `bit_mixer`) and sums the per-task tables by
shard. Each table is sized from the number of distinct contexts in the corpus. Small tables are
broadcast, and larger ones stay distributed (see `context_shards`). The mixing weight of each
context is learned online within a text, and scores do not depend on the partitioning.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, octet_length

from tillcast.llm.arrays import lengths_to_offsets, mix64
from tillcast.llm.bit_mixer import (
    CONTEXTS,
    MIN_SLOT_BITS,
    Mixer,
    SlotBits,
    slot_logits,
    windows,
)
from tillcast.llm.blocks import serialize_batch, deserialize_batch
from tillcast.llm.context_shards import ContextShards
from tillcast.llm.corpus import text_or_empty
from tillcast.llm.texts import Texts, block_udf, iter_text_blocks
from tillcast.operators.skew import hash_repartition

# A key takes up at most two slots, so at least half of a table stays free.
SLOTS_PER_KEY = 4
BROADCAST_SLOT_BITS = 21
SKETCH_BITS = 10
MAX_SLOT_BITS = 24
SHARD_CELLS = 2**17
BLOCK_BYTES = 2**23
# A task flushes its 32-bit counts before they can overflow.
BYTES_PER_TABLE = 2**31

_SHARD_SCHEMA = "start long, shard binary"


@dataclass(frozen=True)
class ContextMixingModel:
    logits: Broadcast
    shards: ContextShards | None = None

    def score(self, docs: DataFrame) -> DataFrame:
        """Add `bits`, `bits_per_byte` and `log10_probability` columns for each text.

        The end of a text counts as one extra byte, so null and empty texts also get finite scores.
        The mixer adapts within a text and resets between texts, so a score does not depend on other
        rows, and duplicate rows get the same score. Existing columns with the output names are
        overwritten. Empty input returns an empty DataFrame.
        """

        def compute_code_lengths(blocks: Iterator[pa.Array]) -> Iterator[pa.Array]:
            mixer = None
            for block in blocks:
                mixer = mixer or Mixer(self.logits.value)
                yield pa.array(mixer.code_lengths(Texts.of(block)))

        if self.shards:
            scored = self.shards.with_bits(docs, self.logits)
        else:
            bits = block_udf(compute_code_lengths, "double", BLOCK_BYTES)(
                text_or_empty()
            )
            scored = docs.withColumn("bits", bits)
        return scored.withColumns(
            {
                "bits_per_byte": col("bits") / (octet_length(text_or_empty()) + 1),
                "log10_probability": -math.log10(2) * col("bits"),
            }
        )


def train_context_mixer(
    docs: DataFrame, slot_bits: SlotBits | None = None
) -> ContextMixingModel:
    """Train on every byte of every row. With empty input, the model assigns 8 bits to any byte.

    Args:
        slot_bits: For each of the `CONTEXTS`, log2 of its table's slot count, or None to keep its
            counts distributed. A slot takes 16 bytes in the broadcast and 64 in a task. By default,
            all sizes are estimated from the number of distinct contexts in the input.
    """
    texts = docs.select(text_or_empty().alias("text"))
    if slot_bits is None:
        slot_bits = _estimate_slot_bits(texts)
    allowed = range(MIN_SLOT_BITS, MAX_SLOT_BITS + 1)
    if len(slot_bits) != len(CONTEXTS) or any(
        bits not in (*allowed, None) for bits in slot_bits
    ):
        raise ValueError(
            f"each of {CONTEXTS} needs a number of slot bits in {allowed}, or None"
        )
    sharded_contexts = [
        context for context, bits in enumerate(slot_bits) if bits is None
    ]
    return ContextMixingModel(
        docs.sparkSession.sparkContext.broadcast(_build_logit_tables(texts, slot_bits)),
        ContextShards.of(texts, sharded_contexts) if sharded_contexts else None,
    )


def _slot_bits_from_sketch(sketch: np.ndarray) -> int | None:
    cardinality = round(len(sketch) * (sketch < 1).sum() / sketch.sum())
    bits = max((SLOTS_PER_KEY * cardinality).bit_length(), MIN_SLOT_BITS)
    return bits if bits <= BROADCAST_SLOT_BITS else None


def _estimate_slot_bits(texts: DataFrame) -> SlotBits:
    """Size each context's table from its distinct key count, estimated to within a few percent.

    Key hashes are split into bins by range; more keys give a lower minimum hash in each bin.
    Additional keys can only raise the estimate, so a task stops hashing a context once its table
    is too large to broadcast.
    """
    shape = (len(CONTEXTS), 1 << SKETCH_BITS)
    max_hash = np.iinfo(np.uint64).max

    def build_sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        minima, candidates = np.full(shape, max_hash, np.uint64), range(len(CONTEXTS))
        for block in iter_text_blocks(batches, BLOCK_BYTES):
            for window in windows(Texts.of(block["text"])):
                for context in candidates:
                    hashes = mix64(window.keys(context))
                    bins = (hashes >> 64 - SKETCH_BITS).view(np.int64)
                    np.minimum.at(minima[context], bins, hashes << SKETCH_BITS)
                candidates = [
                    ctx
                    for ctx in candidates
                    if _slot_bits_from_sketch(minima[ctx] / max_hash)
                ]
        yield pa.record_batch(
            {"place": np.arange(minima.size), "least": minima.reshape(-1) / max_hash}
        )

    sketches = texts.mapInArrow(build_sketch, "place long, least double")
    merged = np.ones(shape)
    for index, minimum in sketches.groupBy("place").min("least").collect():
        merged.flat[index] = minimum
    return [_slot_bits_from_sketch(row) for row in merged]


def _build_logit_tables(
    texts: DataFrame, slot_bits: SlotBits
) -> list[np.ndarray | None]:
    offsets = lengths_to_offsets(
        [0 if bits is None else 16 << bits for bits in slot_bits]
    )
    bits_by_context = {
        context: bits for context, bits in enumerate(slot_bits) if bits is not None
    }

    def flush_counts(counts: np.ndarray) -> Iterator[pa.RecordBatch]:
        for start in range(0, len(counts), SHARD_CELLS):
            if (shard := counts[start : start + SHARD_CELLS]).any():
                cells = np.flatnonzero(shard)
                sparse = {
                    "gap": np.diff(cells, prepend=0).astype(np.uint32),
                    "count": shard[cells],
                }
                yield pa.record_batch(
                    {
                        "start": [start],
                        "shard": [serialize_batch(pa.record_batch(sparse))],
                    }
                )
                shard[cells] = 0

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(offsets[-1], np.uint32)
        pending_bytes = 0
        tables = np.split(counts, offsets[1:-1])
        for block in iter_text_blocks(batches, BLOCK_BYTES):
            for window in windows(Texts.of(block["text"])):
                increments = (
                    (window.live * np.uint64(1 << 32 | 1)).view(np.uint32).reshape(-1)
                )
                for context, bits in bits_by_context.items():
                    cells = window.cells(context, bits).reshape(-1)
                    np.add.at(tables[context], cells.astype(np.intp), increments)
            if (pending_bytes := pending_bytes + block.nbytes) > BYTES_PER_TABLE:
                yield from flush_counts(counts)
                pending_bytes = 0
        if pending_bytes:
            yield from flush_counts(counts)

    def compute_shard_logits(
        key: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        start = key[0].as_py()
        totals = np.zeros(min(SHARD_CELLS, offsets[-1] - start), np.int64)
        for sparse in (
            deserialize_batch(shard) for batch in batches for shard in batch["shard"]
        ):
            totals[np.cumsum(sparse["gap"].to_numpy())] += sparse["count"].to_numpy()
        yield pa.record_batch(
            {"start": [start], "shard": [slot_logits(totals).tobytes()]}
        )

    shards = hash_repartition(
        texts.mapInArrow(count_partition, _SHARD_SCHEMA), "start"
    ).groupBy("start")
    logits = np.zeros(offsets[-1], np.int8)
    for start, shard in shards.applyInArrow(
        compute_shard_logits, _SHARD_SCHEMA
    ).collect():
        logits[start : start + len(shard)] = np.frombuffer(shard, np.int8)
    tables = np.split(logits, offsets[1:-1])
    return [table.reshape(-1, 16) if len(table) else None for table in tables]
