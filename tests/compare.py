"""Helpers for comparing Spark results with DuckDB results and plain Python values."""

import datetime as dt
import io
import math
import time
import uuid
from collections.abc import Callable, Iterable, Sequence
from contextlib import redirect_stdout
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame, SparkSession

from airledger.sources.schemas import LANDING_SCHEMAS
from airledger.sql_specs import with_shared_tables

_SPARK_TYPES = {
    "VARCHAR": "string",
    "BIGINT": "bigint",
    "INTEGER": "int",
    "DOUBLE": "double",
    "BOOLEAN": "boolean",
    "DATE": "date",
    "TIMESTAMP": "timestamp",
}


def _strip_timezone(value: object) -> object:
    return value.replace(tzinfo=None) if isinstance(value, dt.datetime) else value


def _sort_rows(records: Iterable[Sequence]) -> list[tuple]:
    """Sort rows by non-float columns first, so that rounding errors cannot change the order."""

    def sort_key(row: tuple) -> tuple:
        non_float_key = [
            (0, 0) if v is None or isinstance(v, float) else (1, v) for v in row
        ]
        return non_float_key, [v for v in row if isinstance(v, float)]

    return sorted((tuple(map(_strip_timezone, row)) for row in records), key=sort_key)


def rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect rows as sorted tuples, nulls first, with timestamps as naive UTC datetimes."""
    table = (df.select(*columns) if columns else df).toArrow()
    return _sort_rows(zip(*(column.to_pylist() for column in table.columns)))


def _values_match(actual: object, expected: object) -> bool:
    if isinstance(actual, float) and isinstance(expected, float):
        both_nan = math.isnan(actual) and math.isnan(expected)
        return both_nan or math.isclose(actual, expected, rel_tol=1e-9, abs_tol=1e-12)
    return actual == expected


def assert_same_rows(df: DataFrame, expected: Iterable[Sequence]) -> None:
    """Assert that the DataFrame has the expected rows, in any order and within float tolerance."""
    actual, expected = rows(df), _sort_rows(expected)
    for left, right in zip(actual, expected):
        assert len(left) == len(right) and all(
            map(_values_match, left, right)
        ), f"{left} != {right}"
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"


def get_physical_plan(df: DataFrame) -> str:
    """Return the formatted physical plan of a DataFrame."""
    with redirect_stdout(io.StringIO()) as output:
        df.explain("formatted")
    return output.getvalue()


def measure_max_stage_tasks(spark: SparkSession, action: Callable[[], object]) -> int:
    """Return the task count of the largest stage that an action submits from any thread."""
    sc = spark.sparkContext
    tracker = spark.sparkContext.statusTracker()

    def run_marker_job() -> int:
        sc.setLocalProperty("spark.jobGroup.id", group_id := uuid.uuid4().hex)
        spark.range(1, numPartitions=1).collect()
        sc.setLocalProperty("spark.jobGroup.id", None)
        deadline = time.monotonic() + 30
        while (
            not (job_ids := tracker.getJobIdsForGroup(group_id))
            and time.monotonic() < deadline
        ):
            time.sleep(0.05)
        return max(job_ids)

    first_job_id = run_marker_job() + 1
    action()
    jobs = map(tracker.getJobInfo, range(first_job_id, run_marker_job()))
    stages = (
        tracker.getStageInfo(stage_id) for job in jobs for stage_id in job.stageIds
    )
    return max(stage.numTasks for stage in stages if stage)


def connect_duckdb(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open an in-process DuckDB connection with a view for each landing table in ``data_dir``."""
    connection = duckdb.connect(config={"threads": 2})
    for name in LANDING_SCHEMAS:
        path = Path(data_dir, f"{name}.parquet")
        files = path / "*.parquet" if path.is_dir() else path
        connection.execute(
            f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{files}')"
        )
    return connection


def fetch_sql_rows(query: str, data_dir: str) -> list[tuple]:
    """Return the rows of a DuckDB query over the landing tables and the shared SQL spec tables."""
    with connect_duckdb(data_dir) as connection:
        return connection.sql(with_shared_tables(query)).fetchall()


def assert_matches_sql(df: DataFrame, query: str, data_dir: str) -> None:
    """Assert that the columns, types and rows match a DuckDB query over the landing tables."""
    with connect_duckdb(data_dir) as connection:
        expected = connection.sql(query)
        spark_types = [
            _SPARK_TYPES.get(str(dtype), str(dtype)) for dtype in expected.types
        ]
        assert dict(df.dtypes) == dict(zip(expected.columns, spark_types))
        assert_same_rows(df.select(expected.columns), expected.fetchall())
