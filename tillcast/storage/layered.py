"""A keyed merge-on-read table in which each load writes only its own rows."""

from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from tillcast.functions.literals import create_local_df
from tillcast.storage import files
from tillcast.storage.outputs import replacing

LAYERS_PER_COMPACTION = 8


class Layer(NamedTuple):
    """A folder containing the rows for load IDs `first` through `last`."""

    first: int
    last: int

    @property
    def name(self) -> str:
        return f"loads_{self.first}_{self.last}"


class LayeredTable:
    """A table that writes each load as a separate layer and merges layers by key on read.

    Compaction is size-tiered: the newest layers are merged once enough of them are similar in
    size. A large layer is not rewritten until a comparable amount of data has been added, so write
    amplification is logarithmic. Concurrent writers are not supported.

    Args:
        merge_fn: Merges the rows of several layers into one layer. The result must not depend on
            how the layers are grouped.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        merge_fn: Callable[[DataFrame], DataFrame],
    ) -> None:
        self.spark = spark
        self.path = path
        self._no_rows = create_local_df(spark, [], schema)
        self._combine = merge_fn

    def last_load(self) -> int | None:
        return max((layer.last for layer in self._layers()), default=None)

    def has_merged(self, load_id: int) -> bool:
        return any(load_id <= layer.last for layer in self._layers())

    def merge(self, load_id: int, df: DataFrame) -> None:
        """Add rows already merged by key. Skip the load unless its ID exceeds all previous IDs."""
        if not self.has_merged(load_id):
            self._write(Layer(load_id, load_id), df)
            self._compact()

    def read(self) -> DataFrame:
        return self._rows_of(self._layers())

    def _compact(self) -> None:
        candidates, total_size = [], 0
        for layer in reversed(self._layers()):
            layer_size = files.folder_size_bytes(
                self.spark, f"{self.path}/{layer.name}"
            )
            if candidates and layer_size > 2 * total_size:
                break
            candidates, total_size = [layer, *candidates], total_size + layer_size
        if len(candidates) >= LAYERS_PER_COMPACTION:
            self._write(
                Layer(candidates[0].first, candidates[-1].last),
                self._rows_of(candidates),
            )
            for name in (layer.name for layer in candidates):
                files.rename(
                    self.spark, f"{self.path}/{name}", f"{self.path}/_previous/{name}"
                )

    def _write(self, layer: Layer, df: DataFrame) -> None:
        with replacing(self.spark, f"{self.path}/{layer.name}") as staging_path:
            df.to(self._no_rows.schema).write.parquet(staging_path)

    def _rows_of(self, layers: list[Layer]) -> DataFrame:
        if not layers:
            return self._no_rows
        folders = (f"{self.path}/{layer.name}" for layer in layers)
        df = self.spark.read.schema(self._no_rows.schema).parquet(*folders)
        return self._combine(df).select(df.columns) if len(layers) > 1 else df

    def _layers(self) -> list[Layer]:
        """List active layers, oldest first, skipping those left by an interrupted compaction."""
        name_parts = (
            name.split("_") for name in files.list_names(self.spark, self.path)
        )
        all_layers = [
            Layer(*map(int, parts[1:])) for parts in name_parts if parts[0] == "loads"
        ]
        active_layers = []
        for layer in sorted(all_layers, key=lambda x: (x.first, -x.last)):
            if not active_layers or layer.first > active_layers[-1].last:
                active_layers.append(layer)
        return active_layers
