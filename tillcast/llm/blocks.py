"""Batched shuffles for operators with a record per word or suffix, too many for one row each.

The corpus is materialized once as numbered blocks of a few megabytes. Each block packs its records
into binary cells, one row per target bucket, and buckets return results in the same format. The
bucket count scales with the corpus to keep bucket size bounded. Cells shrink as a result, but have
no header and need no Python call of their own, so at worst they cost as much as a row per record.
"""

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import monotonically_increasing_id
from pyspark.sql.types import StructType

from tillcast.llm.arrays import binary_array, run_start_mask
from tillcast.llm.texts import Texts, iter_text_blocks
from tillcast.operators.skew import hash_repartition
from tillcast.session import get_partition_count
from tillcast.storage.workspace import StoreFn, as_table

CELL_SCHEMA = "target long, size long, cell binary"
BUCKET_RECORDS = 500_000

_MIN_COMPRESSION_BYTES = 512
_TOTAL_DTYPE = np.dtype([("total", "i8")])
# Each block is a large row, and by default Parquet buffers 100 rows before checking their size.
_LARGE_ROW_PARQUET_OPTIONS = {
    "parquet.page.size.row.check.min": "1",
    "parquet.block.size": str(2**23),
}


def serialize_batch(batch: pa.RecordBatch, level: int = 1) -> bytes:
    """Serialize a record batch as a zstd-compressed Arrow IPC stream."""
    sink = pa.BufferOutputStream()
    options = pa.ipc.IpcWriteOptions(
        compression=pa.Codec("zstd", level), use_threads=False
    )
    with pa.ipc.new_stream(sink, batch.schema, options=options) as writer:
        writer.write(batch)
    return sink.getvalue().to_pybytes()


def deserialize_batch(serialized: pa.Scalar) -> pa.RecordBatch:
    options = pa.ipc.IpcReadOptions(use_threads=False)
    return pa.ipc.open_stream(serialized.as_py(), options=options).read_next_batch()


def encode_cells(
    columns: Sequence[np.ndarray],
    record_dtype: np.dtype,
    targets: np.ndarray,
    level: int = 1,
) -> pa.Table:
    """Pack records, in order, into one `CELL_SCHEMA` row per target; `size` is uncompressed bytes."""
    order = np.argsort(targets, kind="stable")
    records = np.empty(len(targets), record_dtype)
    for name, column in zip(record_dtype.names, columns, strict=True):
        records[name] = column[order]
    run_starts = np.flatnonzero(run_start_mask(targets[order]))
    offsets = np.append(run_starts, len(order)) * record_dtype.itemsize
    cells, sizes = binary_array(records.view(np.uint8), offsets).cast(
        pa.binary()
    ), np.diff(offsets)
    is_large = pa.array(sizes >= _MIN_COMPRESSION_BYTES)
    codec = pa.Codec("zstd", level)
    compressed = [
        codec.compress(cell, asbytes=True)
        for cell in cells.filter(is_large).to_pylist()
    ]
    cells = pc.replace_with_mask(cells, is_large, pa.array(compressed, pa.binary()))
    return pa.table(
        {
            "target": targets[order[run_starts]].astype(np.int64),
            "size": sizes,
            "cell": cells,
        }
    )


def decode_cells(cells: pa.Table, record_dtype: np.dtype) -> list[np.ndarray]:
    """Decode `CELL_SCHEMA` rows into one array per record field."""
    is_large = pc.greater_equal(cells["size"].combine_chunks(), _MIN_COMPRESSION_BYTES)
    compressed = cells.select(["cell", "size"]).filter(is_large).to_pydict().values()
    decompressed = [
        pa.decompress(cell, size, "zstd", asbytes=True)
        for cell, size in zip(*compressed)
    ]
    payloads = pc.replace_with_mask(
        cells["cell"].combine_chunks(), is_large, pa.array(decompressed, "binary")
    )
    records = np.frombuffer(Texts.of(payloads).data, record_dtype)
    return [records[name] for name in record_dtype.names]


def write_blocks(
    df: DataFrame,
    block_to_row: Callable[[pa.RecordBatch], dict],
    schema: str,
    block_bytes: int,
    store: StoreFn = as_table,
) -> DataFrame:
    """Store one `block_to_row` result per roughly `block_bytes` of `text`, with a `block` ID."""

    def build_block_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in iter_text_blocks(batches, block_bytes):
            yield pa.RecordBatch.from_pylist([block_to_row(block)])

    blocks = df.mapInArrow(build_block_rows, schema)
    return store(
        blocks.withColumn("block", monotonically_increasing_id()),
        **_LARGE_ROW_PARQUET_OPTIONS,
    )


def bucket_count(blocks: DataFrame, num_records: int) -> int:
    return max(num_records // BUCKET_RECORDS, get_partition_count(blocks.sparkSession))


def compute_corpus_totals(
    blocks: DataFrame,
    count_keys: Callable[[pa.Scalar], Sequence[np.ndarray]],
    record_dtype: np.dtype,
    num_buckets: int,
) -> DataFrame:
    """Compute corpus-wide counts for each block's keys, to be decoded with `read_totals`.

    Counts are pre-aggregated, so even a hot key shuffles at most one record per block.
    The sum of the extra column `counted_keys` is the number of distinct keys with a total above 0.

    Args:
        blocks: DataFrame with `block` and `content` columns.
        count_keys: Returns the distinct 64-bit hashes of a block's keys, ascending, and their counts.
        record_dtype: The unsigned types used to shuffle a hash and a count. The high bits of a hash
            determine its bucket, so they need not all be included.
    """

    def emit_partial_counts(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block_id, content in zip(batch["block"], batch["content"]):
                hashes, counts = count_keys(content)
                cells = encode_cells(
                    [hashes, counts], record_dtype, (hashes >> 32) * num_buckets >> 32
                )
                yield from cells.append_column(
                    "block", pa.repeat(block_id, len(cells))
                ).to_batches()

    def aggregate_bucket(bucket: pa.Table) -> pa.Table:
        hashes, counts = decode_cells(bucket, record_dtype)
        key_indices = pa.array(hashes.copy()).dictionary_encode().indices.to_numpy()
        totals = np.bincount(key_indices, counts).astype(np.int64)
        block_ids = np.repeat(
            bucket["block"].to_numpy(),
            bucket["size"].to_numpy() // record_dtype.itemsize,
        )
        cells = encode_cells([totals[key_indices]], _TOTAL_DTYPE, block_ids)
        counted_keys = np.count_nonzero(totals) * (np.arange(len(cells)) == 0)
        cells = cells.append_column("bucket", bucket["target"])
        return cells.append_column("counted_keys", pa.array(counted_keys))

    partial_counts = blocks.mapInArrow(
        emit_partial_counts, f"{CELL_SCHEMA}, block long"
    )
    return apply_by_target(
        partial_counts,
        aggregate_bucket,
        f"{CELL_SCHEMA}, bucket long, counted_keys long",
    )


def read_totals(cells: pa.Table) -> np.ndarray:
    """Decode the corpus-wide totals for one block, in the order of its keys."""
    return decode_cells(cells.sort_by("bucket"), _TOTAL_DTYPE)[0]


def apply_by_target(
    cells: DataFrame, func: Callable[[pa.Table], pa.Table], schema: str
) -> DataFrame:
    """Group cells by `target` and apply `func` to each group."""
    return (
        hash_repartition(cells, "target").groupBy("target").applyInArrow(func, schema)
    )


def cogroup_by_block(
    blocks: DataFrame,
    cells: DataFrame,
    func: Callable[[pa.Table, pa.Table], pa.Table],
    schema: StructType | str,
) -> DataFrame:
    """Cogroup each block (a single-row table) with the cells that target it, and apply `func`."""
    cogrouped = (
        hash_repartition(blocks, "block")
        .groupBy("block")
        .cogroup(hash_repartition(cells, "target").groupBy("target"))
    )
    return cogrouped.applyInArrow(func, schema)
