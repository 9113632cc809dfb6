"""Helpers for comparing a job's output with the result of its reference SQL in DuckDB."""

from collections.abc import Callable, Iterator
from concurrent.futures import Future, ThreadPoolExecutor
from pathlib import Path

import duckdb
import pyarrow as pa
import pytest
from pyspark.sql import DataFrame, SparkSession

from tallyhouse.crosscheck import get_job_sql, with_shared_ctes
from tallyhouse.model.lake_tables import LAKE_TABLES


def run_sql(query: str, lake_dir: str) -> pa.Table:
    """Run a self-contained query in DuckDB with the lake tables registered as views."""
    with duckdb.connect() as connection:
        for name in LAKE_TABLES:
            connection.execute(
                f"CREATE VIEW {name} AS FROM read_parquet('{lake_dir}/{name}.parquet')"
            )
        return pa.table(connection.sql(query))


def fetch_sql_rows(query: str, lake_dir: str) -> list[tuple]:
    """Run a query that may reference the shared CTEs and return its rows as tuples."""
    return as_tuples(run_sql(with_shared_ctes(query), lake_dir))


def as_tuples(table: pa.Table) -> list[tuple]:
    return list(zip(*(column.to_pylist() for column in table.columns)))


def sort_rows(rows: list[tuple]) -> list[tuple]:
    """Sort rows by their non-float values first, so that floating-point error cannot change the order."""

    def sort_key(row: tuple) -> tuple:
        exact_values = tuple(
            repr(0.0 if isinstance(value, float) else value) for value in row
        )
        return exact_values, tuple(
            round(value, 6) for value in row if isinstance(value, float)
        )

    return sorted(rows, key=sort_key)


def collect_sorted_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect a small DataFrame as tuples in ascending order, nulls first."""
    selected_df = df.select(*columns) if columns else df
    return sorted(
        map(tuple, selected_df.collect()),
        key=lambda row: [(value is not None, value) for value in row],
    )


def get_input_files(df: DataFrame) -> set[Path]:
    """Return the paths of a DataFrame's input files."""
    return set(map(Path, df.inputFiles()))


def assert_same_table(actual: pa.Table, expected: pa.Table) -> None:
    """Assert that column names, types and rows match, ignoring row order and comparing floats within 1e-9."""
    assert actual.schema.names == expected.schema.names
    assert actual.schema.types == expected.schema.types
    assert actual.num_rows == expected.num_rows
    for actual_row, expected_row in zip(
        sort_rows(as_tuples(actual)), sort_rows(as_tuples(expected))
    ):
        if actual_row != expected_row:
            assert actual_row == tuple(
                pytest.approx(v, rel=1e-9, abs=1e-9) if isinstance(v, float) else v
                for v in expected_row
            )


def assert_matches_sql(spark: SparkSession, job: Callable, lake_dir: str) -> None:
    assert_same_table(
        job(spark, lake_dir).toArrow(), run_sql(get_job_sql(job), lake_dir)
    )


def comparisons_in_progress(
    request: pytest.FixtureRequest, spark: SparkSession
) -> Iterator[dict[tuple, Future]]:
    """Run the comparisons for a module's selected ``(job, lake)`` cases concurrently and yield their futures.

    On small tables, Spark scheduling overhead dominates a job's runtime, so concurrency saves most of the time.
    """
    tests = [
        test
        for test in request.session.items
        if test.module is request.module and hasattr(test, "callspec")
    ]
    cases = [
        (test.callspec.params["job"], test.callspec.params["lake"]) for test in tests
    ]
    pool = ThreadPoolExecutor(max_workers=4)
    yield {
        case: pool.submit(
            assert_matches_sql, spark, case[0], request.getfixturevalue(case[1])
        )
        for case in cases
    }
    pool.shutdown(cancel_futures=True)
