"""Incremental extraction of the source rows needed to compute features for given dates."""

from collections.abc import Iterable, Sequence
from datetime import date, datetime, time, timedelta
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, exists, lit, zeroifnull
from pyspark.sql.types import DateType, StructField, StructType

from tillcast.features.prices import PRICE_RECORD_ORDER
from tillcast.features.sales import SALE_ACTION_CODE
from tillcast.operators.asof import build_daily_spans
from tillcast.snapshots import DEFAULT_RUN_DAY, HISTORY_OFFSETS, Snapshots
from tillcast.sources.ranges import sql_literal
from tillcast.sources.schemas import SCHEMAS
from tillcast.sources.tables import Source, Sources, open_sources, table_path
from tillcast.storage import files
from tillcast.storage.outputs import replacing
from tillcast.storage.partitioned import PartitionedTable
from tillcast.storage.workspace import as_table, resolve_output_folder

# The date or timestamp column of each table. Other tables are small and are extracted in full.
DATE_COLUMNS = {
    "order_event": "event_time",
    "competitor_price": "price_time",
    "click_event": "event_date",
    "item_history": "moment",
}

_DAY = timedelta(1)


class DatePartitionedExtract:
    """An extract folder that any job can use as its source for the dates pulled so far.

    Event tables are partitioned by date. Each pull overwrites the partitions it needs, picking up
    late-arriving rows without creating duplicates. Price history is limited to the records in
    effect on a pulled date.
    """

    def __init__(self, sources: Sources, folder: str) -> None:
        self.spark = sources.spark
        self.sources = sources
        self.folder = folder

    def pull(self, snapshots: Snapshots) -> Sources:
        """Resume any interrupted pull, then extract the rows required for `snapshots`."""
        pulls = self._pulls()
        if pulls and self._finish(pulls) and pulls[-1] == snapshots:
            return Sources.from_folder(self.spark, self.folder)
        request = [snapshots.run_day.isoformat(), snapshots.offsets, snapshots.span]
        files.write_json_atomic(
            self.spark, f"{self.folder}/_pulls/{len(pulls) + 1:06d}.json", request
        )
        self._finish([*pulls, snapshots])
        return Sources.from_folder(self.spark, self.folder)

    def _pulls(self) -> list[Snapshots]:
        folder = f"{self.folder}/_pulls"
        requests = (
            files.read_json(self.spark, f"{folder}/{filename}")
            for filename in files.list_names(self.spark, folder, ".json")
        )
        return [
            Snapshots(date.fromisoformat(run_day), *rest) for run_day, *rest in requests
        ]

    def _finish(self, pulls: list[Snapshots]) -> bool:
        """Extract the last pull's pending tables sequentially and return whether there were any."""
        marker_folder = f"{self.folder}/_pulls/{len(pulls):06d}"
        completed = files.list_names(self.spark, marker_folder)
        pending = [table for table in SCHEMAS if table not in completed]
        for table in pending:
            if table in DATE_COLUMNS and table != "item_history":
                self._pull_events(table, pulls)
            else:
                df = (
                    self._settings_in_force(pulls)
                    if table in DATE_COLUMNS
                    else self.sources[table]
                )
                with replacing(
                    self.spark, table_path(self.folder, table)
                ) as staging_path:
                    df.write.parquet(staging_path)
            files.write_json_atomic(self.spark, f"{marker_folder}/{table}", "pulled")
        return bool(pending)

    def _pull_events(self, table: str, pulls: list[Snapshots]) -> None:
        """Overwrite the event partitions required by the last pull.

        Windows end at midnight, so only that instant is needed from the following day.
        """
        column = f"{{{DATE_COLUMNS[table]}}}"
        days = _required_dates(table, pulls[-1])
        affected_days = (
            days if table == "click_event" else days | {day + _DAY for day in days}
        )
        full_days = affected_days.intersection(
            day for pull in pulls for day in _required_dates(table, pull)
        )

        def day_start_sql(day: date) -> str:
            return sql_literal(
                day if table == "click_event" else datetime.combine(day, time())
            )

        predicates = [
            f"{column} >= {day_start_sql(start)} AND {column} < {day_start_sql(end)}"
            for start, end in _consecutive_date_ranges(full_days)
        ]
        predicates += [
            f"{column} = {day_start_sql(day)}"
            for day in sorted(affected_days - full_days)
        ]
        condition = " OR ".join(f"({predicate})" for predicate in predicates)
        if table == "order_event":
            condition = f"{{action_code}} = {SALE_ACTION_CODE} AND ({condition})"
        schema = StructType([*SCHEMAS[table], StructField("row_date", DateType())])
        target = PartitionedTable(
            self.spark, table_path(self.folder, table), schema, "row_date"
        )
        target.replace(
            self.sources.fetch(table, condition).withColumn(
                "row_date", _row_date(table)
            ),
            affected_days,
        )

    def _settings_in_force(self, pulls: list[Snapshots]) -> DataFrame:
        dates = sorted({day for pull in pulls for day in pull.dates})
        cutoff = sql_literal(datetime.combine(dates[-1], time()))
        history = self.sources.fetch("item_history", f"{{moment}} <= {cutoff}")
        spans = build_daily_spans(
            history, "item_id", PRICE_RECORD_ORDER, dates[0], dates[-1]
        )
        covers_pulled_date = exists(
            lit(dates), lambda day: day.between(col("first_date"), col("last_date"))
        )
        return spans.filter(covers_pulled_date).select(history.columns)


def dated_source_extract(
    spark: SparkSession,
    source: Source,
    *,
    run_day: date = DEFAULT_RUN_DAY,
    offsets: Sequence[int] = HISTORY_OFFSETS,
    first_offsets: Sequence[int] = (1, 3),
    span: int = 1,
    output: str | None = None,
) -> DataFrame:
    """Extract feature inputs for `offsets` to `output` and return row counts by table and date.

    Any `offsets` that are also in `first_offsets` are extracted first so priority jobs can start
    early. `first_rows` is the row count after that initial pull.
    """
    extract = DatePartitionedExtract(
        open_sources(spark, source), resolve_output_folder(spark, output)
    )
    snapshots = Snapshots(run_day, offsets, span)
    priority = set(offsets) & set(first_offsets)
    initial = final = _row_counts(
        extract.pull(snapshots.with_offsets(priority or offsets))
    )
    if priority and priority != set(offsets):
        final = _row_counts(extract.pull(snapshots))
    combined = initial.withColumnRenamed("row_count", "first_rows").unionByName(
        final, allowMissingColumns=True
    )
    counts = (
        zeroifnull(F.sum(name)).alias(name) for name in ("first_rows", "row_count")
    )
    return (
        combined.groupBy("table_name", "row_date")
        .agg(*counts)
        .filter(col("row_count") > 0)
    )


def _required_dates(table: str, snapshots: Snapshots) -> set[date]:
    lags = {0}
    if table == "order_event":
        lags.update(
            *(range(low, high + 1) for low, high in snapshots.trailing_lags.values())
        )
    return {day - timedelta(lag) for day in snapshots.dates for lag in lags}


def _consecutive_date_ranges(days: set[date]) -> Iterable[tuple[date, date]]:
    """Collapse consecutive dates into half-open [start, end) ranges."""
    next_days = {day + _DAY for day in days}
    return zip(sorted(days - next_days), sorted(next_days - days), strict=True)


def _row_date(table: str) -> Column:
    return (col(DATE_COLUMNS[table]) if table in DATE_COLUMNS else lit(None)).cast(
        "date"
    )


def _row_counts(sources: Sources) -> DataFrame:
    table_dates = (
        sources[table].select(lit(table), _row_date(table)) for table in SCHEMAS
    )
    df = reduce(DataFrame.union, table_dates).toDF("table_name", "row_date")
    return as_table(df.groupBy(df.columns).agg(count("*").alias("row_count")))
