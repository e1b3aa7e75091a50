"""The persisted feature history, backfilled in batches of dates."""

import logging
from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tillcast.features.matrix import FeatureAssembler, build_feature_scope
from tillcast.features.registry import FEATURE_NAMES, Recipe
from tillcast.session import with_setting
from tillcast.snapshots import DEFAULT_RUN_DAY, HISTORY_OFFSETS
from tillcast.sources.tables import Source, open_sources
from tillcast.storage import files
from tillcast.storage.partitioned import PartitionedTable
from tillcast.storage.workspace import resolve_output_folder

log = logging.getLogger(__name__)


class BackfillError(RuntimeError):
    """Raised when a backfill fails partway through. Completed dates are preserved."""


def feature_history(
    spark: SparkSession,
    source: Source,
    *,
    run_day: date = DEFAULT_RUN_DAY,
    offsets: Sequence[int] = HISTORY_OFFSETS,
    span: int = 1,
    features: Sequence[str] = FEATURE_NAMES,
    calendar_days: bool = False,
    own_weekday: bool = False,
    output: str | None = None,
    dates_per_step: int = 31,
    rebuild: bool = False,
) -> DataFrame:
    """Backfill a date-partitioned feature table for the given past days and return it.

    A restart builds only the dates not yet completed for this run day. `rebuild` overwrites the
    given dates regardless; use it when their source data has changed. A table is tied to the
    features, span and options it was created with (see `Recipe`) and rejects any others.
    """
    config = Recipe(features, span, calendar_days, own_weekday)
    snapshots = config.snapshots(run_day, offsets)
    path = f"{resolve_output_folder(spark, output)}/feature_history"
    if (
        stored_config := files.get_or_create_json(
            spark, f"{path}/_recipe.json", config.__repr__
        )
    ) != repr(config):
        raise ValueError(
            f"{path} holds other features or another span: {stored_config}"
        )
    table = PartitionedTable(
        spark, path, config.schema, "snapshot_date", rebalance=False
    )
    progress = _ProgressLog(spark, f"{path}/_progress")
    completed_state = f"built for run day {run_day}"

    completed_dates = set() if rebuild else progress.dates_in_state(completed_state)
    pending_offsets = [
        offset
        for offset in snapshots.offsets
        if snapshots.date_at(offset) not in completed_dates
    ]
    if not pending_offsets:
        return table.read()
    scope = build_feature_scope(
        open_sources(spark, source), snapshots.with_offsets(pending_offsets)
    )
    assembler = FeatureAssembler(
        scope, config.features, reused=len(pending_offsets) > dates_per_step
    )
    for start in range(0, len(pending_offsets), dates_per_step):
        batch = snapshots.with_offsets(pending_offsets[start : start + dates_per_step])
        batch_df = assembler.rows(batch)
        progress.record(batch.dates, "started")
        try:
            with with_setting(spark, "spark.sql.parquet.compression.codec", "zstd"):
                table.replace(batch_df, batch.dates)
        except Exception as error:
            raise BackfillError(
                f"could not build {batch.first} to {batch.last} of {path}"
            ) from error
        progress.record(batch.dates, completed_state)
        log.info("built %s to %s of %s", batch.first, batch.last, path)
    return table.read()


class _ProgressLog:
    """Append-only log of numbered entries; the latest entry for a date determines its state."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.spark = spark
        self.folder = folder

    def record(self, dates: Sequence[date], state: str) -> None:
        path = f"{self.folder}/{len(self._notes()):08d}.json"
        files.write_json_atomic(
            self.spark, path, {day.isoformat(): state for day in dates}
        )

    def dates_in_state(self, target_state: str) -> set[date]:
        states: dict[str, str] = {}
        for filename in self._notes():
            states |= files.read_json(self.spark, f"{self.folder}/{filename}")
        return {
            date.fromisoformat(day)
            for day, state in states.items()
            if state == target_state
        }

    def _notes(self) -> list[str]:
        return files.list_names(self.spark, self.folder, ".json")
