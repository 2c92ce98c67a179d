"""Helpers for running reference SQL on a data folder and comparing tables regardless of row order."""

from __future__ import annotations

from functools import cache
from pathlib import Path

import duckdb
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame

from landfall.plans.catalog import get_equivalent_sql
from landfall.sources.schemas import INPUT_SCHEMAS

REFERENCE_SQL = get_equivalent_sql()


@cache
def expected(name: str, data_dir: str) -> pa.Table:
    """Run a job's reference SQL on a data folder with DuckDB and return the result."""
    with duckdb.connect() as connection:
        for table in INPUT_SCHEMAS:
            connection.read_parquet(
                str(Path(data_dir, f"{table}.parquet"))
            ).create_view(table)
        return pa.table(connection.sql(REFERENCE_SQL[name]))


def expected_as_pandas(name: str, data_dir: str) -> pd.DataFrame:
    """Return the result of :func:`expected` as a pandas DataFrame."""
    return expected(name, data_dir).to_pandas()


def to_pandas(df: DataFrame) -> pd.DataFrame:
    """Convert a Spark DataFrame to pandas, with dates as ``datetime.date``."""
    return df.toArrow().to_pandas()


def rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the rows as plain tuples, sorted with nulls first."""
    selected_df = df.select(*columns) if columns else df
    return sorted(
        map(tuple, selected_df.collect()),
        key=lambda row: [(value is not None, value) for value in row],
    )


def _to_sorted_pandas(table: pa.Table) -> pd.DataFrame:
    sortable_fields = [
        field for field in table.schema if not pa.types.is_nested(field.type)
    ]
    sort_fields = sorted(
        sortable_fields, key=lambda field: pa.types.is_floating(field.type)
    )
    return table.sort_by(
        [(field.name, "ascending") for field in sort_fields]
    ).to_pandas()


def assert_tables_equal(actual: pa.Table, reference: pa.Table) -> None:
    """Assert that columns, types and rows match, allowing for floating-point error from summation order."""
    assert [(field.name, field.type.id) for field in actual.schema] == [
        (f.name, f.type.id) for f in reference.schema
    ]
    pd.testing.assert_frame_equal(
        _to_sorted_pandas(actual),
        _to_sorted_pandas(reference),
        check_exact=False,
        rtol=1e-10,
        atol=1e-10,
    )
