"""Partitioned Parquet tables with exactly-once loads.

A load reads and writes only the affected partitions. Tables can be read by any Parquet reader,
but do not support concurrent writers.
"""

from collections.abc import Callable, Collection, Iterable, Sequence
from datetime import date
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit
from pyspark.sql.types import StructType

from tillcast.storage import files
from tillcast.storage.workspace import cached

PartitionValue = date | int


class PartitionedTable:
    """A Parquet table partitioned by one low-cardinality column, such as a date.

    Args:
        rebalance: Shuffle each load by the partition column to write fewer, larger files. If False,
            each task writes its own rows, which suits large, evenly distributed loads.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType | str,
        partition_by: str,
        rebalance: bool = True,
    ) -> None:
        self.spark = spark
        self.path = path
        self.schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
        self.partition_by = partition_by
        self.rebalance = rebalance

    def read(self, partitions: Iterable[PartitionValue] | None = None) -> DataFrame:
        """Read the given partitions (all by default). Return an empty DataFrame if none exist."""
        folders = self._folders(partitions)
        if not folders:
            return self._no_rows()
        reader = self.spark.read.schema(self.schema).option("basePath", self.path)
        return reader.parquet(*folders).select(self.schema.names)

    def replace(self, df: DataFrame, partitions: Collection[PartitionValue]) -> None:
        """Overwrite the given partitions with `df`, truncating any that receive no rows."""
        listings = {
            path: files.list_names(self.spark, path)
            for path in self._folders(partitions)
        }
        self._overwrite(df)
        folders_to_truncate = [
            path
            for path, names in listings.items()
            if files.list_names(self.spark, path) == names
        ]
        if partitions and not self._folders(None):
            # Other Parquet readers need at least one file to infer the schema.
            folders_to_truncate.append(
                f"{self.path}/{self.partition_by}={min(partitions)}"
            )
        for folder in folders_to_truncate:
            self._no_rows().drop(self.partition_by).write.parquet(
                folder, mode="overwrite"
            )

    def partitions_of(self, df: DataFrame) -> list[PartitionValue]:
        return [row[0] for row in df.select(self.partition_by).distinct().collect()]

    def _overwrite(self, df: DataFrame, *subpartition_columns: str) -> None:
        writer = (
            df.hint("rebalance", self.partition_by) if self.rebalance else df
        ).write
        writer.option("partitionOverwriteMode", "dynamic").parquet(
            self.path,
            mode="overwrite",
            partitionBy=[self.partition_by, *subpartition_columns],
        )

    def _folders(self, partitions: Iterable[PartitionValue] | None) -> list[str]:
        prefix = f"{self.partition_by}="
        names = {
            n for n in files.list_names(self.spark, self.path) if n.startswith(prefix)
        }
        if partitions is not None:
            names &= {f"{prefix}{value}" for value in partitions}
        return [f"{self.path}/{name}" for name in sorted(names)]

    def _no_rows(self) -> DataFrame:
        return self.spark.createDataFrame([], self.schema).limit(0)


class UpsertTable(PartitionedTable):
    """A partitioned table that applies each load as an idempotent upsert.

    Updated partitions are first written to a staging folder, then copied into the table. A failure
    during staging leaves the table unchanged. After a failure during the copy, the next merge
    retries the copy, so a load is never applied twice.
    """

    def has_merged(self, load_id: int) -> bool:
        self._finish_pending()
        return files.exists(self.spark, self._receipt(load_id))

    def merged_loads(self) -> list[int]:
        """Return the IDs of all merged loads in ascending order."""
        self._finish_pending()
        names = files.list_names(self.spark, f"{self.path}/_loads/merged", ".json")
        return sorted(int(name.removesuffix(".json")) for name in names)

    def details_of(self, load_id: int) -> Any:
        return files.read_json(self.spark, self._receipt(load_id))

    def merge(
        self,
        load_id: int,
        changes: DataFrame,
        merge_fn: Callable[[DataFrame, DataFrame], DataFrame],
        details: Any = None,
    ) -> None:
        """Overwrite the partitions affected by `changes` with `merge_fn(existing, changes)`.

        Load IDs that were already merged are skipped. `details` is stored as JSON load metadata.
        """
        if self.has_merged(load_id):
            return
        with cached(changes):
            merged = merge_fn(self.read(self.partitions_of(changes)), changes)
            merged.select(self.schema.names).write.parquet(
                self._pending, mode="overwrite"
            )
        files.write_json_atomic(self.spark, f"{self._pending}/_details.json", details)
        files.write_json_atomic(self.spark, f"{self._pending}/_load.json", load_id)
        self._finish_pending()

    def accumulate(
        self, load_id: int, changes: DataFrame, keys: Sequence[str], *agg_exprs: Column
    ) -> None:
        """Merge partial aggregates by applying `agg_exprs` to each key's existing and new rows."""
        self.merge(
            load_id,
            changes,
            lambda old, new: old.unionByName(new).groupBy(*keys).agg(*agg_exprs),
        )

    @property
    def _pending(self) -> str:
        return f"{self.path}/_loads/pending"

    def _receipt(self, load_id: int) -> str:
        return f"{self.path}/_loads/merged/{load_id}.json"

    def _finish_pending(self) -> None:
        load_id = files.read_json(self.spark, f"{self._pending}/_load.json")
        if load_id is not None and not files.exists(self.spark, self._receipt(load_id)):
            self._overwrite(self.spark.read.schema(self.schema).parquet(self._pending))
            details = files.read_json(self.spark, f"{self._pending}/_details.json")
            files.write_json_atomic(self.spark, self._receipt(load_id), details)


class AppendOnlyTable(PartitionedTable):
    """An append-only table subpartitioned by load ID, so a retry overwrites only its own data."""

    def __init__(
        self, spark: SparkSession, path: str, schema: str, partition_by: str
    ) -> None:
        super().__init__(spark, path, f"{schema}, load_id bigint", partition_by)

    def append(self, load_id: int, df: DataFrame) -> None:
        self._overwrite(df.withColumn("load_id", lit(load_id)), "load_id")

    def append_unseen(
        self, load_id: int, df: DataFrame, keys: Sequence[str]
    ) -> DataFrame:
        """Deduplicate against earlier loads by `keys`, then append and return the new rows.

        Duplicates must fall in the same partition, since only affected partitions are checked.
        """
        with cached(df.distinct()) as incoming:
            partitions = self.partitions_of(incoming)
            existing = self.read(partitions).filter(col("load_id") < load_id)
            self.append(load_id, incoming.join(existing, list(keys), "left_anti"))
        return self.read(partitions).filter(col("load_id") == load_id).drop("load_id")
