"""Helpers for embedding small driver-side values in a Spark plan."""

import json
from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import from_json, lit
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType


def array_literal(values: Sequence, element_type: str) -> Column:
    """Build an array as a single constant; `lit` would create one expression per element."""
    return from_json(lit(json.dumps(values)), f"array<{element_type}>")


def create_local_df(
    spark: SparkSession, rows: Sequence[Sequence], schema_ddl: str
) -> DataFrame:
    """Create a small DataFrame of known size that can be read without running a Spark job."""
    schema = StructType.fromDDL(schema_ddl)
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )
