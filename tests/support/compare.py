"""Helpers for comparing Spark results with DuckDB results or expected rows computed in Python."""

import math
from collections import Counter
from collections.abc import Iterable, Iterator, Mapping
from contextlib import contextmanager
from pathlib import Path
from uuid import uuid4

import duckdb
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import spark_partition_id

from tillwork import schema

FEEDS = (
    schema.CUSTOMER_FEED,
    schema.CATALOG_FEED,
    schema.ORDER_FEED,
    schema.LINE_FEED,
    schema.STOCK_MOVEMENTS,
)
INPUTS = (*schema.SHOP_TABLES, *FEEDS, schema.IMPORT_RECORDS)

_SPARK_TYPES = {"integer": "int", "varchar": "string", "timestamp": "timestamp_ntz"}


def connect_duckdb(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open an in-process DuckDB connection with the input tables in ``data_dir`` registered as views."""
    connection = duckdb.connect()
    for table in INPUTS:
        path = Path(data_dir, f"{table.name}.parquet")
        if path.exists():
            connection.read_parquet(
                str(path / "*.parquet" if path.is_dir() else path)
            ).create_view(table.name)
    return connection


def query(data_dir: str, sql: str) -> list[tuple]:
    with connect_duckdb(data_dir) as connection:
        return connection.sql(sql).fetchall()


def sort_rows(rows: Iterable[Iterable]) -> list[tuple]:
    """Return the rows as tuples, sorted by their non-float columns with nulls first."""

    def sort_key(row: tuple) -> list:
        return [
            (
                value is not None,
                0 if value is None or isinstance(value, float) else value,
            )
            for value in row
        ]

    return sorted(map(tuple, rows), key=sort_key)


def collect_rows(frame: DataFrame, *columns: str) -> list[tuple]:
    table = (frame.select(*columns) if columns else frame).toArrow()
    return sort_rows(zip(*(column.to_pylist() for column in table.columns)))


def assert_rows(
    actual: DataFrame, expected: Iterable[Iterable], tolerance: float = 1e-9
) -> None:
    """Assert that the rows are equal, ignoring order. Floats may differ by a relative ``tolerance``."""

    def values_match(left: object, right: object) -> bool:
        if isinstance(left, float) and right is not None:
            return math.isclose(left, right, rel_tol=tolerance, abs_tol=1e-12)
        return left == right

    actual_rows = collect_rows(actual)
    expected_rows = sort_rows(expected)
    for row, expected_row in zip(actual_rows, expected_rows):
        assert len(row) == len(expected_row) and all(
            map(values_match, row, expected_row)
        ), f"{actual.columns}: {row} is not {expected_row}"
    assert len(actual_rows) == len(
        expected_rows
    ), f"{len(actual_rows)} rows instead of {len(expected_rows)}"


def assert_matches_sql(actual: DataFrame, data_dir: str, sql: str) -> None:
    """Assert that the column names, types and rows match the DuckDB query result."""
    with connect_duckdb(data_dir) as connection:
        expected = connection.sql(sql)
        duckdb_types = [str(dtype).lower() for dtype in expected.types]
        expected_dtypes = [
            (name, _SPARK_TYPES.get(dtype, dtype))
            for name, dtype in zip(expected.columns, duckdb_types)
        ]
        assert (
            actual.dtypes == expected_dtypes
        ), f"{actual.dtypes} is not {expected_dtypes}"
        assert_rows(actual, expected.fetchall())


def executed_plan(frame: DataFrame) -> str:
    """Execute the DataFrame and return its final physical plan after adaptive query execution."""
    frame.collect()
    return (
        frame._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


def scan_metric(frame: DataFrame, name: str) -> int:
    """Return a file scan metric for one execution. The plan must have a single scan and no joins or aggregates."""
    fresh_df = frame.select("*")
    fresh_df.collect()
    return (
        fresh_df._jdf.queryExecution()
        .executedPlan()
        .collectLeaves()
        .head()
        .metrics()
        .apply(name)
        .value()
    )


def count_files_read(frame: DataFrame) -> int:
    """Count the files read by the plan's leftmost scan in one execution, after any dynamic partition pruning."""
    frame.collect()
    node = frame._jdf.queryExecution().executedPlan().executedPlan()
    while not node.nodeName().startswith("Scan"):
        node = (
            node.plan()
            if node.nodeName().endswith("QueryStage")
            else node.children().head()
        )
    return node.metrics().apply("numFiles").value()


@contextmanager
def work_done(spark: SparkSession) -> Iterator[Counter]:
    """Yield a counter that is populated on exit with the block's executed ``stages`` and ``rows_read`` from files."""
    sc = spark.sparkContext
    job_group = uuid4().hex
    metrics = Counter()
    sc.setLocalProperty("spark.jobGroup.id", job_group)
    try:
        yield metrics
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    tracker = sc.statusTracker()
    store = sc._jsc.sc().statusStore()
    for stage_id in {
        sid
        for job_id in tracker.getJobIdsForGroup(job_group)
        for sid in tracker.getJobInfo(job_id).stageIds
    }:
        if (info := tracker.getStageInfo(stage_id)) and info.numCompletedTasks:
            metrics.update(
                stages=1, rows_read=store.lastStageAttempt(stage_id).inputRecords()
            )


@contextmanager
def settings(spark: SparkSession, values: Mapping[str, object]) -> Iterator[None]:
    """Temporarily override Spark session config, restoring the previous values on exit."""
    previous = {key: spark.conf.get(key, None) for key in values}
    for key, value in values.items():
        spark.conf.set(key, str(value))
    try:
        yield
    finally:
        for key, value in previous.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def largest_task_share(frame: DataFrame) -> float:
    """Measure skew as the fraction of rows in the DataFrame's largest output partition."""
    partition_ids_df = frame.select(spark_partition_id().alias("task"))
    counts = [count for _, count in partition_ids_df.groupBy("task").count().collect()]
    return max(counts) / sum(counts)
