"""Helpers for comparing query results with each other and with reference SQL."""

import json
import math
import time
from pathlib import Path

import duckdb

from storetide.sources.schemas import TABLE_SCHEMAS

_SPARK_TYPES = {"VARCHAR": "string", "INTEGER": "int"}


def sort_rows(rows):
    """Return rows as sorted tuples, using a null-safe sort key that tolerates floating-point noise."""

    def sort_key(row):
        return [
            (value is None, f"{value:.6e}" if isinstance(value, float) else value)
            for value in row
        ]

    return sorted((tuple(row) for row in rows), key=sort_key)


def collect_sorted_rows(df, *columns):
    return sort_rows((df.select(*columns) if columns else df).collect())


def assert_same_rows(actual, expected):
    actual = sort_rows(actual)
    expected = sort_rows(expected)
    for got, wanted in zip(actual, expected):
        assert len(got) == len(wanted) and all(
            map(_values_match, got, wanted)
        ), f"got {got}, expected {wanted}"
    assert len(actual) == len(
        expected
    ), f"got {len(actual)} rows, expected {len(expected)}"


def _values_match(got, wanted):
    if isinstance(got, float) and isinstance(wanted, float):
        return math.isclose(got, wanted, rel_tol=1e-9, abs_tol=1e-9)
    return got == wanted


def connect_duckdb(data_dir):
    """Open an in-process DuckDB connection with a view for each table in ``data_dir``."""
    connection = duckdb.connect()
    for name in TABLE_SCHEMAS:
        connection.execute(
            f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{data_dir}/{name}.parquet')"
        )
    return connection


def assert_matches_sql(df, sql, data_dir):
    with connect_duckdb(data_dir) as connection:
        result = connection.sql(sql)
        expected_types = [
            _SPARK_TYPES.get(str(dtype), str(dtype).lower()) for dtype in result.types
        ]
        assert df.dtypes == list(zip(result.columns, expected_types))
        assert_same_rows(df.collect(), result.fetchall())


def fetch_sql_rows(sql, data_dir):
    with connect_duckdb(data_dir) as connection:
        return connection.sql(sql).fetchall()


def read_output_lines(output_dir):
    """Read all lines from a Spark output directory in part-file order."""
    return [
        line
        for part in sorted(Path(output_dir).glob("part-*"))
        for line in part.read_text("utf-8").splitlines()
    ]


def read_output_json(output_dir):
    return [json.loads(line) for line in read_output_lines(output_dir)]


def get_file_mtimes(directory):
    """Map each file under ``directory`` to its modification time, to detect whether a run changed it."""
    return {
        path: path.stat().st_mtime_ns
        for path in Path(directory).rglob("*")
        if path.is_file()
    }


def wait_for_event_log_offset(spark, log_path):
    """Wait until the asynchronously written event log includes all finished tasks, then return that byte offset."""
    marker = f"marker {time.monotonic_ns()}"
    offset = log_path.stat().st_size
    spark.sparkContext.setJobDescription(marker)
    spark.range(1).collect()
    spark.sparkContext.setJobDescription(None)
    for _ in range(600):
        with log_path.open("rb") as log_file:
            log_file.seek(offset)
            if (position := log_file.read().find(marker.encode())) >= 0:
                return offset + position
        time.sleep(0.05)
    raise TimeoutError("the event log did not catch up")


def max_shuffle_records_read(task_metrics):
    return max(
        task["Shuffle Read Metrics"]["Total Records Read"] for task in task_metrics
    )


def total_input_records(task_metrics):
    return sum(task["Input Metrics"]["Records Read"] for task in task_metrics)
