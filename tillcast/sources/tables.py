"""A common interface to the raw source tables, independent of the storage backend."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from tillcast.session import map_concurrently
from tillcast.sources.schemas import SCHEMAS, validate_schema


class Sources:
    """Raw source tables by name, loaded and validated against their schemas on first access."""

    def __init__(
        self, spark: SparkSession, location: str, open_table: Callable[[str], DataFrame]
    ) -> None:
        self.spark = spark
        self.location = location
        self._open_table = open_table
        self._opened: dict[str, DataFrame] = {}

    @classmethod
    def from_folder(cls, spark: SparkSession, folder: str) -> "Sources":
        """Read each table from `NAME.parquet`, a file or an optionally partitioned folder."""

        def open_table(name: str) -> DataFrame:
            path = table_path(folder, name)
            # Validate first: an explicit schema would silently read a missing column as nulls.
            validate_schema(name, spark.read.parquet(path).schema)
            return spark.read.schema(SCHEMAS[name]).parquet(path)

        return cls(spark, folder, open_table)

    @classmethod
    def from_catalog(cls, spark: SparkSession, database: str) -> "Sources":
        """Read tables or views from a database in the session catalog."""

        def open_table(name: str) -> DataFrame:
            df = spark.table(f"{database}.{name}")
            validate_schema(name, df.schema)
            return df

        return cls(spark, database, open_table)

    def __getitem__(self, name: str) -> DataFrame:
        if name not in self._opened:
            columns = SCHEMAS[name].names
            self._opened[name] = self._open_table(name).select(columns)
        return self._opened[name]

    def fetch(self, name: str, condition: str) -> DataFrame:
        """Return rows matching a SQL predicate that references columns as `{column}`."""
        return self[name].filter(
            condition.format_map({col: col for col in SCHEMAS[name].names})
        )

    def check_schemas(self) -> None:
        """Validate all source schemas up front, so a job fails before writing any output."""
        map_concurrently(self.spark, self.__getitem__, SCHEMAS)


Source = str | Sources


def table_path(folder: str, name: str) -> str:
    return f"{folder}/{name}.parquet"


def open_sources(spark: SparkSession, source: Source) -> Sources:
    """Create `Sources` from a folder path, or return an existing instance unchanged."""
    return (
        source
        if isinstance(source, Sources)
        else Sources.from_folder(spark, str(source))
    )
