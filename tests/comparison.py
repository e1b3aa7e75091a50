"""Helpers for comparing the schemas and rows of results, ignoring row order."""

from contextlib import redirect_stdout
from io import StringIO
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from tillcast.sources.schemas import SCHEMAS
from tillcast.sql_twins import load_sql_equivalents

REFERENCE_QUERIES = load_sql_equivalents()


def run_sql(folder: str | Path, sql: str, **tables: pa.Table) -> pa.Table:
    """Run a DuckDB query against the source tables in `folder` and any additional `tables`."""
    with duckdb.connect() as connection:
        for name in SCHEMAS:
            connection.sql(
                f"CREATE VIEW {name} AS SELECT * FROM '{folder}/{name}.parquet'"
            )
        for name, table in tables.items():
            connection.register(name, table)
        return connection.sql(sql).to_arrow_table()


def run_reference_query(folder: str | Path, name: str) -> pa.Table:
    return run_sql(folder, REFERENCE_QUERIES[name])


def assert_same_rows(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert that column names, types and rows match, ignoring row order.

    Floating-point columns allow for rounding error from summation; all others must match exactly.
    """
    actual = _sort_rows(actual)
    expected = _sort_rows(expected)
    assert actual.schema.names == expected.schema.names
    assert actual.schema.types == expected.schema.types
    assert actual.num_rows == expected.num_rows
    for name in actual.schema.names:
        left, right = actual[name], expected[name]
        if pa.types.is_floating(left.type):
            assert left.is_null().equals(right.is_null()), f"the nulls of {name} differ"
            np.testing.assert_allclose(left, right, rtol=1e-9, atol=1e-9, err_msg=name)
        else:
            assert left.equals(right), f"{name} differs"


def _sort_rows(data: DataFrame | pa.Table) -> pa.Table:
    """Sort by non-float columns first so that floating-point error cannot reorder rows."""
    table = data.toArrow() if isinstance(data, DataFrame) else data
    exact_cols = [col for col in table.columns if not pa.types.is_floating(col.type)]
    float_cols = [
        pc.round(col, 7) for col in table.columns if pa.types.is_floating(col.type)
    ]
    keys = pa.table({str(i): col for i, col in enumerate(exact_cols + float_cols)})
    return table.take(
        pc.sort_indices(keys, [(name, "ascending") for name in keys.schema.names])
    )


def collect_tuples(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect a small DataFrame as sorted tuples, with nulls first."""
    selected_df = df.select(*(columns or df.columns))
    return [tuple(row) for row in selected_df.orderBy(selected_df.columns).collect()]


def physical_plan(df: DataFrame) -> str:
    with redirect_stdout(StringIO()) as buffer:
        df.explain("formatted")
    return buffer.getvalue()
