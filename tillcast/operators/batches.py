"""Group a task's Arrow record batches into chunks."""

from collections.abc import Iterator

import pyarrow as pa


def iter_chunks(batches: Iterator[pa.RecordBatch], min_rows: int) -> Iterator[pa.Table]:
    """Combine batches into tables, flushing at `min_rows` rows to keep task memory bounded."""
    buffer, row_count = [], 0
    for batch in batches:
        buffer.append(batch)
        if (row_count := row_count + len(batch)) >= min_rows:
            yield pa.Table.from_batches(buffer)
            buffer, row_count = [], 0
    if row_count:
        yield pa.Table.from_batches(buffer)
