"""Tests that outputs stay consistent and loads are idempotent when a job is interrupted."""

from tempfile import TemporaryDirectory
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from tests.comparison import collect_tuples
from tillcast.functions.literals import create_local_df
from tillcast.storage import files
from tillcast.storage.layered import LayeredTable
from tillcast.storage.partitioned import AppendOnlyTable, UpsertTable, PartitionedTable
from tillcast.storage.warehouse import open_destination
from tillcast.storage.workspace import (
    resolve_output_folder,
    scratch_tables,
    get_shared_folder,
)

SCHEMA = "key int, amount bigint, part int"


def publish(spark, destination, run_id: int, column: str = "run") -> None:
    with destination.publishing() as release:
        for mode in ("elasticity", "optimal"):
            release.save(spark.range(run_id, run_id + 1).toDF(column), mode)


def read_active_runs(destination) -> set[tuple]:
    return {
        *collect_tuples(destination.read("elasticity")),
        *collect_tuples(destination.read("optimal")),
    }


def test_publish_replaces_release_with_deleted_files(spark, tmp_path):
    spark.sql("CREATE DATABASE expired")
    with TemporaryDirectory(dir=tmp_path) as temp_dir:
        publish(spark, open_destination(spark, "catalog:expired", temp_dir), 1)
    destination = open_destination(spark, "catalog:expired", str(tmp_path))
    publish(spark, destination, 2)
    assert read_active_runs(destination) == {(2,)}


def test_compaction_merges_small_layers_and_skips_large_layer(
    spark, tmp_path, interrupt
):
    def sum_by_key(df):
        return df.groupBy("key").agg(F.sum("amount").alias("amount"))

    table = LayeredTable(spark, str(tmp_path), "key bigint, amount bigint", sum_by_key)
    table.merge(0, spark.range(50_000).selectExpr("id AS key", "1 AS amount"))
    increment_df = create_local_df(spark, [(7, 1)], "key bigint, amount bigint")
    interrupt(table, "_write", call=9, after=True)
    with pytest.raises(InterruptedError):
        for load_id in range(1, 9):
            table.merge(load_id, increment_df)
    for load_id in range(8, 16):
        table.merge(load_id, increment_df)
    assert collect_tuples(table.read().filter("amount > 1")) == [(7, 16)]
    assert {path.split("/")[-2] for path in table.read().inputFiles()} == {
        "loads_0_0",
        "loads_1_15",
    }


def test_scratch_tables_are_deleted_on_context_exit(spark):
    with scratch_tables(spark) as materialise:
        path, *_ = materialise(spark.range(3)).inputFiles()
        assert files.exists(spark, path)
    assert not files.exists(spark, path)


def test_replace_overwrites_only_listed_partitions_even_without_new_rows(
    spark, tmp_path
):
    table = PartitionedTable(spark, str(tmp_path), SCHEMA, "part")
    table.replace(
        create_local_df(spark, [(1, 1, 1), (2, 2, 2), (3, 3, 3)], SCHEMA), [1, 2, 3]
    )
    table.replace(create_local_df(spark, [(9, 9, 1)], SCHEMA), [1, 2])
    assert collect_tuples(table.read()) == [(3, 3, 3), (9, 9, 1)]


@pytest.mark.parametrize("after_copy", [False, True])
def test_interrupted_upsert_is_applied_exactly_once(
    spark, tmp_path, interrupt, after_copy
):
    table = UpsertTable(spark, str(tmp_path), SCHEMA, "part")

    def upsert(load_id, *rows):
        total = F.sum("amount").alias("amount")
        table.accumulate(
            load_id, create_local_df(spark, rows, SCHEMA), ["key", "part"], total
        )

    upsert(0, (1, 10, 1), (2, 20, 2))
    original_files = set((tmp_path / "part=2").iterdir())
    interrupt(table, "_overwrite", after=after_copy)
    with pytest.raises(InterruptedError):
        upsert(1, (1, 5, 1))
    upsert(1, (1, 5, 1))
    upsert(0, (1, 10, 1), (2, 20, 2))
    upsert(2)
    assert collect_tuples(table.read()) == [(1, 15, 1), (2, 20, 2)]
    assert table.merged_loads() == [0, 1, 2]
    assert set((tmp_path / "part=2").iterdir()) == original_files


def test_append_unseen_returns_same_new_rows_on_retry(spark, tmp_path):
    table = AppendOnlyTable(spark, str(tmp_path), SCHEMA, "part")
    table.append(0, create_local_df(spark, [(1, 1, 1)], SCHEMA))
    incoming_df = create_local_df(spark, [(1, 1, 1), (2, 2, 1), (2, 2, 1)], SCHEMA)
    for _ in range(2):
        assert collect_tuples(table.append_unseen(1, incoming_df, ["key"])) == [
            (2, 2, 1)
        ]
    assert collect_tuples(table.read(), "key", "load_id") == [(1, 0), (2, 1)]


def test_default_output_folder_is_under_checkpoint_dir(spark):
    assert spark.conf.get("spark.checkpoint.dir") in resolve_output_folder(spark, None)


def test_get_shared_folder_raises_on_cluster_without_checkpoint_dir():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(SimpleNamespace(sparkContext=context, conf={}))
