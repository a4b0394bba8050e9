"""Helpers for order-independent result comparison and for running the reference SQL."""

from collections import defaultdict
from collections.abc import Iterable
from operator import itemgetter
from pathlib import Path

import duckdb
import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType
from rigline.plain_sql import build_statement
from rigline.sources.tables import SCHEMAS


def table(spark: SparkSession, schema: str, rows: Iterable[tuple]) -> DataFrame:
    """Create a DataFrame from rows, using Arrow to avoid starting a Python worker."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    named_rows = [dict(zip(arrow_schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(pa.Table.from_pylist(named_rows, arrow_schema), schema)


def plain(data_dir: str, name: str) -> pa.Table:
    """Run the named reference SQL statement in DuckDB against the tables in ``data_dir``."""
    with duckdb.connect() as connection:
        for table_name in SCHEMAS:
            path = Path(data_dir, f"{table_name}.parquet")
            files = path / "*.parquet" if path.is_dir() else path
            connection.read_parquet(str(files)).create_view(table_name)
        return connection.sql(build_statement(name)).to_arrow_table()


def assert_same_rows(
    actual: DataFrame | pa.Table,
    expected: pa.Table | list[dict],
    tolerance: float = 1e-9,
) -> None:
    """Assert that rows match in any order, counting duplicates; floats are within ``tolerance``."""
    actual_table = actual.toArrow() if isinstance(actual, DataFrame) else actual
    if isinstance(expected, list):
        expected = pa.Table.from_pylist(expected, actual_table.schema)
    assert actual_table.column_names == expected.column_names
    assert actual_table.num_rows == expected.num_rows
    actual_table, expected = _sort_table(actual_table), _sort_table(expected)
    for name in actual_table.column_names:
        if pa.types.is_floating(actual_table[name].type):
            assert (
                actual_table[name].is_null().to_pylist()
                == expected[name].is_null().to_pylist()
            ), name
            actual_values, expected_values = (
                table[name].to_numpy() for table in (actual_table, expected)
            )
            np.testing.assert_allclose(
                actual_values, expected_values, tolerance, tolerance, err_msg=name
            )
        elif not actual_table[name].equals(expected[name]):
            pairs = zip(actual_table[name].to_pylist(), expected[name].to_pylist())
            assert [pair for pair in pairs if pair[0] != pair[1]][:5] == [], name


def _sort_table(table: pa.Table) -> pa.Table:
    scalar_fields = [
        field for field in table.schema if not pa.types.is_nested(field.type)
    ]
    sort_fields = sorted(
        scalar_fields, key=lambda field: pa.types.is_floating(field.type)
    )
    return table.sort_by([(field.name, "ascending") for field in sort_fields])


def group_rows_by(rows: pa.Table | list[dict], *key_columns: str) -> dict:
    """Group rows by one or more key columns."""
    groups = defaultdict(list)
    for row in rows.to_pylist() if isinstance(rows, pa.Table) else rows:
        groups[itemgetter(*key_columns)(row)].append(row)
    return groups


def records(df: pd.DataFrame) -> list[dict]:
    """Convert a pandas DataFrame to a list of dicts, with ``None`` for missing values."""
    return df.astype(object).where(df.notna(), None).to_dict("records")
