"""Shared storage for intermediate results that survives executor loss."""

import tempfile
import uuid
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession

from tillcast.session import is_local, get_partition_count, with_setting
from tillcast.storage import files

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"
SHUFFLE_CLEANUP_KEY = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

StoreFn = Callable[..., DataFrame]


def get_shared_folder(spark: SparkSession) -> str:
    """This application's folder under `spark.checkpoint.dir`.

    Where the setting is missing, a single-machine session gets a temporary folder. A cluster is
    refused, because its executors could not see one.
    """
    sc = spark.sparkContext
    if sc.getCheckpointDir() is None:
        folder = spark.conf.get(CHECKPOINT_DIR_KEY, None)
        if not folder and not is_local(spark):
            raise RuntimeError(
                f"set {CHECKPOINT_DIR_KEY} to a folder that all executors share"
            )
        sc.setCheckpointDir(folder or tempfile.mkdtemp(prefix="tillcast-"))
    return sc.getCheckpointDir()


def resolve_output_folder(spark: SparkSession, folder: str | None) -> str:
    """Return `folder` if given, otherwise a unique path under `outputs` in the shared folder."""
    if folder:
        return str(folder).rstrip("/")
    return f"{get_shared_folder(spark)}/outputs/{uuid.uuid4().hex}"


def materialize(rows: DataFrame) -> DataFrame:
    """Materialize the DataFrame and truncate its lineage with a reliable checkpoint."""
    get_shared_folder(rows.sparkSession)
    return rows.checkpoint()


def as_table(rows: DataFrame, *partition_by: str, **options: str) -> DataFrame:
    """Materialize as Parquet, enabling column pruning and accurate size statistics downstream.

    The table is stored under `scratch` in the shared folder and deleted when the application exits.
    The `partition_by` columns come last in the schema, and filters on them prune partitions.
    """
    folder = _new_scratch_folder(rows.sparkSession)
    table = _write_table(folder, rows, *partition_by, **options)
    files.remove_at_exit(rows.sparkSession, folder)
    return table


def in_waves(dfs: Sequence[DataFrame]) -> DataFrame:
    """Materialize DataFrames sequentially to limit shuffle disk usage, and return their union."""
    with with_setting(dfs[0].sparkSession, SHUFFLE_CLEANUP_KEY, "true"):
        return reduce(DataFrame.unionByName, map(as_table, dfs))


@contextmanager
def scratch_tables(spark: SparkSession) -> Iterator[StoreFn]:
    """Yield a function like `as_table` whose tables are deleted when the context exits."""
    folder = _new_scratch_folder(spark)
    try:
        yield partial(_write_table, folder)
    finally:
        files.remove(spark, folder)


def _new_scratch_folder(spark: SparkSession) -> str:
    return f"{get_shared_folder(spark)}/scratch/{uuid.uuid4().hex}"


def _write_table(
    folder: str, rows: DataFrame, *partition_by: str, **options: str
) -> DataFrame:
    path = f"{folder}/{uuid.uuid4().hex}"
    rows.write.options(**options).parquet(path, partitionBy=list(partition_by) or None)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist a DataFrame for reuse within the context, and unpersist it on exit."""
    # AQE does not coalesce the small partitions of a cached plan.
    rows = rows.coalesce(get_partition_count(rows.sparkSession)).persist()
    try:
        yield rows
    finally:
        rows.unpersist()
