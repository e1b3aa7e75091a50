"""Publish result tables under stable names in the Spark catalog or a JDBC database."""

import json
import re
import uuid
from collections.abc import Collection, Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from tillcast.functions.literals import create_local_df
from tillcast.sources.database import Database
from tillcast.storage import files
from tillcast.storage.outputs import recover_pending_swaps
from tillcast.storage.results import (
    Destination,
    Release,
    ResultTables,
    saving,
    table_for,
)

CATALOG_PREFIX = "catalog:"

# A folder path, `catalog:NAME` for a database in the session catalog, or a JDBC database.
DestinationSpec = str | Database | None


def open_destination(
    spark: SparkSession, spec: DestinationSpec, output: str
) -> Destination:
    """Open the destination for a single writer, defaulting to the `output` folder."""
    if isinstance(spec, Database):
        return DatabaseTables(spark, spec, output)
    if spec and spec.startswith(CATALOG_PREFIX):
        return CatalogTables(spark, spec.removeprefix(CATALOG_PREFIX), output)
    tables = ResultTables(spark, spec or output)
    recover_pending_swaps(spark, tables.folder)
    return tables


class CatalogTables(Destination):
    """Session catalog views backed by releases stored under `folder`.

    Each table's view selects from the shared `current_results` view, which references the files
    of every table. Altering that view switches all tables atomically.
    """

    def __init__(self, spark: SparkSession, database: str, folder: str) -> None:
        if not all(part.isidentifier() for part in database.split(".")):
            raise ValueError(f"{database!r} is not a valid database name")
        self.spark = spark
        self.database = database
        self.folder = files.qualify_path(spark, folder)
        self._current = f"{database}.current_results"

    @contextmanager
    def publishing(self) -> Iterator[Release]:
        release = Release(f"{self.folder}/releases/{uuid.uuid4().hex}")
        yield release
        live_paths = self._live_paths()
        paths = live_paths | {
            name: f"{release.folder}/{name}" for name in release.tables
        }
        # Create views for new tables first, initially empty, so nothing can fail after the cutover.
        for name in release.tables:
            with saving(name):
                if self._current not in self._definition(f"{self.database}.{name}"):
                    self._point_at(paths | live_paths, shown=live_paths)
                    self.spark.sql(
                        f"CREATE VIEW {self.database}.{name} WITH SCHEMA EVOLUTION AS "
                        f"SELECT {name}.* FROM {self._current} WHERE table_name = '{name}'"
                    )
        with saving(*release.tables):
            self._point_at(paths, shown=paths)

    def read(self, mode: str, table: str | None = None) -> DataFrame:
        return self.spark.table(f"{self.database}.{table_for(mode, table)}")

    def version(self, mode: str, table: str | None = None) -> str | None:
        return self._live_paths().get(table_for(mode, table))

    def _point_at(self, paths: Mapping[str, str], shown: Collection[str]) -> None:
        def to_sql(name: str) -> str:
            columns = (
                f"{'struct(*)' if table == name else 'NULL'} AS {table}"
                for table in paths
            )
            source = f"parquet.`{paths[name]}` WHERE {name in shown}"
            return f"SELECT '{name}' AS table_name, {', '.join(columns)} FROM {source}"

        action = "ALTER" if self.spark.catalog.tableExists(self._current) else "CREATE"
        self.spark.sql(
            f"{action} VIEW {self._current} AS {' UNION ALL '.join(map(to_sql, paths))}"
        )

    def _live_paths(self) -> dict[str, str]:
        paths = re.findall(
            r"parquet\.`([^`]+)` WHERE True", self._definition(self._current)
        )
        return {path.rpartition("/")[2]: path for path in paths}

    def _definition(self, view: str) -> str:
        if not self.spark.catalog.tableExists(view):
            return ""
        description = self.spark.sql(f"DESCRIBE EXTENDED {view} AS JSON").first()[0]
        return json.loads(description).get("view_text", "")


class DatabaseTables(Destination):
    """JDBC tables that are created on first use and keep a fixed schema afterwards.

    Executors load staging tables in parallel, then a single transaction replaces the contents of
    all target tables with the staged rows.
    """

    _VERSIONS = "published_version"

    def __init__(self, spark: SparkSession, database: Database, folder: str) -> None:
        self.spark = spark
        self.database = database
        self.folder = folder

    @contextmanager
    def publishing(self) -> Iterator[Release]:
        version = uuid.uuid4().hex
        release = Release(f"{self.folder}/releases/{version}")
        yield release
        statements = []
        for name, df in {
            **release.tables,
            self._VERSIONS: self._version_rows(version),
        }.items():
            target = self.database.relation(name)
            with saving(target):
                self.database.write(df, f"{target}_staging", "overwrite")
                self.database.write(df.limit(0), target, "ignore")
            statements += [
                f"DELETE FROM {target}",
                f"INSERT INTO {target} SELECT * FROM {target}_staging",
            ]
        with saving(*release.tables):
            self.database.transact(self.spark, statements)

    def read(self, mode: str, table: str | None = None) -> DataFrame:
        return self.database.read(
            self.spark, self.database.relation(table_for(mode, table))
        )

    def version(self, mode: str, table: str | None = None) -> str | None:
        relation = self.database.relation(self._VERSIONS)
        self.database.write(self._version_rows(), relation, "ignore")
        return (
            self.database.read(self.spark, relation).agg({"version": "max"}).first()[0]
        )

    def _version_rows(self, *versions: str) -> DataFrame:
        return create_local_df(
            self.spark, [(version,) for version in versions], "version string"
        )
