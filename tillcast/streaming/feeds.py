"""Streaming readers for source tables and a base class for streaming sinks.

Rows can arrive days late and must still be counted, so a watermark could never evict state. The
queries are therefore stateless: each micro-batch is aggregated independently and merged into a
persisted table, either into the affected date partitions or as a new layer. Merges are idempotent,
so a micro-batch that is reprocessed after a restart is applied only once.
"""

import math
from abc import ABC, abstractmethod

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, shiftright, xxhash64
from pyspark.sql.streaming import StreamingQuery

from tillcast.operators.changes import find_added_rows
from tillcast.session import get_partition_count
from tillcast.sources.schemas import SCHEMAS
from tillcast.sources.tables import Sources
from tillcast.storage import files
from tillcast.storage.outputs import replacing
from tillcast.storage.workspace import as_table

REPLAY_BATCHES = 3

# The column that approximates arrival order for each table.
ARRIVAL_COLUMNS = {
    "click_event": "event_date",
    "order_event": "loaded_at",
    "item_history": "history_id",
    "competitor_price": "price_time",
    "scoring_sku": "sku",
}

_MIN_ROWS_PER_FILE = 25_000
_DELIVERY_MARKER = ".delivery"
_ID_PARTITION_BITS = 16


class LiveTable(ABC):
    """A persisted table updated by a streaming query. Its folder also holds the checkpoint."""

    def __init__(self, folder: str) -> None:
        self.folder = folder

    @abstractmethod
    def absorb(self, batch_df: DataFrame, batch_id: int) -> None:
        """Merge a micro-batch into the table. Must be idempotent for a given `batch_id`."""

    @abstractmethod
    def read(self) -> DataFrame:
        """Return the current contents of the table."""

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        """Apply row-level transformations to the stream before `absorb` is called."""
        return stream_df

    def follow(
        self, stream_df: DataFrame, interval: str | None = None
    ) -> StreamingQuery:
        """Start or resume the streaming query.

        Triggers at `interval` (e.g. '1 minute') if given, otherwise processes all available data
        and stops.
        """
        trigger = {"processingTime": interval} if interval else {"availableNow": True}
        return (
            self.prepare(stream_df)
            .writeStream.foreachBatch(self.absorb)
            .option("checkpointLocation", f"{self.folder}/checkpoint")
            .trigger(**trigger)
            .start()
        )

    def catch_up(self, stream_df: DataFrame) -> DataFrame:
        """Process all data that arrived since the last checkpoint and return the table."""
        self.follow(stream_df).awaitTermination()
        return self.read()


def read_feed(
    spark: SparkSession, path: str, table: str, files_per_batch: int = 1_000
) -> DataFrame:
    """Stream the Parquet files that land in a folder, with the source table's declared schema."""
    reader = spark.readStream.schema(SCHEMAS[table]).option(
        "maxFilesPerTrigger", files_per_batch
    )
    return reader.parquet(path)


def replay(
    sources: Sources, table: str, folder: str, batches: int, by_arrival: bool = True
) -> DataFrame:
    """Replay a source table as a stream of micro-batches to simulate live ingestion.

    Each call stages the rows that earlier calls have not delivered, regardless of how they were
    added to the table. Deliveries are immutable, so the files referenced by the checkpoint are
    still available after a restart.

    Args:
        by_arrival: Range-partition the batches by the table's arrival column. If false, rows are
            written in storage order, which avoids a full shuffle.
    """
    spark = sources.spark
    path = f"{folder}/deliveries/{table}"
    df = sources[table]
    arrival_col = col(ARRIVAL_COLUMNS[table])
    deliveries = files.list_names(spark, path, _DELIVERY_MARKER)
    if deliveries:
        is_id = df.select(arrival_col).dtypes[0][1] == "bigint"
        partition_expr = (
            shiftright(arrival_col, _ID_PARTITION_BITS)
            if is_id
            else arrival_col.cast("date")
        )
        delivered_df = spark.read.schema(SCHEMAS[table]).parquet(
            f"{path}/*{_DELIVERY_MARKER}"
        )
        df = as_table(find_added_rows(df, delivered_df, partition_expr))
    if (row_count := df.count()) or not deliveries:
        deliveries.append(f"{len(deliveries):06d}{_DELIVERY_MARKER}")
        files_per_batch = min(
            get_partition_count(spark), 1 + row_count // (batches * _MIN_ROWS_PER_FILE)
        )
        target_file_count = batches * files_per_batch
        if by_arrival:
            writer = df.repartitionByRange(
                target_file_count, arrival_col, xxhash64(*df.columns)
            ).write
        else:
            writer = df.write.option(
                "maxRecordsPerFile", math.ceil(row_count / target_file_count)
            )
        with replacing(spark, f"{path}/{deliveries[-1]}") as staging_path:
            writer.parquet(staging_path)
    file_count = len(files.list_names(spark, f"{path}/{deliveries[-1]}", ".parquet"))
    return read_feed(
        spark, f"{path}/*{_DELIVERY_MARKER}", table, math.ceil(file_count / batches)
    )
