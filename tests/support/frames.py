"""Helpers for building small test DataFrames and comparing results."""

import math
from datetime import datetime, timedelta

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema

from hitlake.sources.dataset import SCHEMAS

NOON = datetime(2025, 3, 10, 12)
LOG_SCHEMA = to_arrow_schema(SCHEMAS["access_log"])


def make_request(seconds: float = 0, **columns) -> dict:
    """Build a synthetic request timestamped ``seconds`` after ``NOON``."""
    return {"tp_timestamp": NOON + timedelta(seconds=seconds), **columns}


def make_log_table(requests) -> pa.Table:
    defaults = {
        "tp_ingest_timestamp": NOON,
        "tp_partition": "web",
        "tp_index": "a",
        "tp_source_location": "/a.log",
    }
    rows = [
        {"tp_id": f"r{index:06d}", **defaults, **columns}
        for index, columns in enumerate(requests)
    ]
    return pa.Table.from_pylist(rows, LOG_SCHEMA)


def make_log_df(spark, requests) -> DataFrame:
    return spark.createDataFrame(make_log_table(requests), SCHEMAS["access_log"])


def read_rows(data_dir: str, table: str) -> list[dict]:
    return pq.read_table(f"{data_dir}/{table}.parquet").to_pylist()


def run_sql(data_dir: str, sql: str) -> list[dict]:
    with duckdb.connect() as connection:
        for table in SCHEMAS:
            connection.read_parquet(f"{data_dir}/{table}.parquet").create_view(table)
        result = connection.sql(sql)
        return [
            dict(zip(result.columns, row, strict=True)) for row in result.fetchall()
        ]


def get_executed_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def assert_rows_equal(actual: DataFrame, expected) -> None:
    """Assert that the rows match, ignoring order but counting duplicates.

    Expected rows are tuples, or dicts containing at least the columns of ``actual``.
    """

    def sort_key(row):
        return repr([value for value in row if not isinstance(value, float)]), repr(row)

    expected_rows = [
        (
            tuple(row[name] for name in actual.columns)
            if isinstance(row, dict)
            else tuple(row)
        )
        for row in expected
    ]
    actual_rows = [tuple(row) for row in actual.collect()]
    for actual_row, expected_row in zip(
        sorted(actual_rows, key=sort_key),
        sorted(expected_rows, key=sort_key),
        strict=False,
    ):
        assert all(
            _values_equal(a, b) for a, b in zip(actual_row, expected_row, strict=True)
        ), f"got {actual_row}, expected {expected_row}"
    assert len(actual_rows) == len(
        expected_rows
    ), f"got {len(actual_rows)} rows, expected {len(expected_rows)}"


def _values_equal(a, b) -> bool:
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=1e-10, abs_tol=1e-14)
    return a == b
