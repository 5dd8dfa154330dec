"""Test helpers for comparing results and querying Parquet tables with DuckDB."""

import math
from collections.abc import Iterable
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame

from cleanmart.operators.frames import small_frame
from cleanmart.runtime.files import OwnFolder

frame = small_frame


def sorted_rows(result: DataFrame | Iterable[tuple]) -> list[tuple]:
    """Return the rows as tuples, sorted by non-float values first to tolerate rounding error."""

    def sort_key(row: tuple) -> tuple:
        non_floats = [repr(value) for value in row if not isinstance(value, float)]
        return non_floats, [value for value in row if isinstance(value, float)]

    rows = result.collect() if isinstance(result, DataFrame) else result
    return sorted(map(tuple, rows), key=sort_key)


def assert_same_rows(
    actual: DataFrame | Iterable, expected: DataFrame | Iterable
) -> None:
    def values_match(left, right) -> bool:
        if isinstance(left, float) and isinstance(right, float):
            return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-9)
        return left == right

    actual = sorted_rows(actual)
    expected = sorted_rows(expected)
    for row, expected_row in zip(actual, expected):
        assert len(row) == len(expected_row) and all(
            map(values_match, row, expected_row)
        ), f"{row} != {expected_row}"
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"


def connect(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open an in-memory DuckDB connection with a view for each Parquet table in `data_dir`."""
    connection = duckdb.connect()
    for path in Path(data_dir).glob("*.parquet"):
        files = path / "*.parquet" if path.is_dir() else path
        connection.read_parquet(str(files)).create_view(path.stem)
    return connection


def query(data_dir: str, sql: str) -> list[tuple]:
    with connect(data_dir) as connection:
        return connection.sql(sql).fetchall()


def physical_plan(df: DataFrame, capsys) -> str:
    capsys.readouterr()
    df.explain()
    return capsys.readouterr().out


def stop(*_arguments, **_options):
    """Simulate a job failure when patched in place of a step."""
    raise InterruptedError("stopped by the test")


def start_new_run(monkeypatch) -> None:
    """Simulate an application restart by clearing the registry of directories it created."""
    monkeypatch.setattr(OwnFolder, "_by_path", {})
