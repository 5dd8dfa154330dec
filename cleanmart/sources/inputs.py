"""Readers for a job's input tables."""

from collections.abc import Mapping
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from cleanmart.runtime.files import count_input_files, input_files, total_bytes
from cleanmart.runtime.parallel import map_concurrently
from cleanmart.runtime.session import task_slots

# A directory with one `<name>.parquet` file or subdirectory per table, or DataFrames keyed by name.
Inputs = str | Mapping[str, DataFrame]

SMALL_TABLE_BYTES = 128 << 20


def input_path(data: Inputs, name: str) -> str | None:
    """Return the table's path, or None if it was provided as a DataFrame."""
    return None if isinstance(data, Mapping) else f"{data}/{name}.parquet"


def read_input(spark: SparkSession, data: Inputs, name: str) -> DataFrame:
    path = input_path(data, name)
    return spark.read.parquet(path) if path else data[name]


def read_inputs(spark: SparkSession, data: Inputs, *names: str) -> list[DataFrame]:
    """Read multiple tables, listing their files concurrently."""
    return map_concurrently(spark, partial(read_input, spark, data), names)


def read_repartitioned(spark: SparkSession, data: Inputs, name: str) -> DataFrame:
    """Read an input table, repartitioning it if needed for expensive per-row processing.

    A small table may be a single row group, which only one task can read, so small tables with
    few files are repartitioned across all task slots.
    """
    df = read_input(spark, data, name)
    n_slots = task_slots(spark)
    has_few_files = 0 < count_input_files(df) < n_slots
    if has_few_files and total_bytes(spark, input_files(df)) <= SMALL_TABLE_BYTES:
        return df.repartition(n_slots)
    return df
