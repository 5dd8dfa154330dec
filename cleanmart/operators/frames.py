"""Helpers for building and reshaping DataFrames."""

import json
from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import DataType, StructType


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def as_struct_type(schema: StructType | str) -> StructType:
    return StructType.fromDDL(schema) if isinstance(schema, str) else schema


def empty_frame(spark: SparkSession, schema: StructType | str) -> DataFrame:
    """Create a DataFrame that the optimizer recognizes as empty."""
    nulls = (
        F.lit(None).cast(field.dataType).alias(field.name)
        for field in as_struct_type(schema)
    )
    return spark.range(0).select(*nulls).limit(0)


def small_frame(
    spark: SparkSession, schema: StructType | str, rows: Iterable[tuple]
) -> DataFrame:
    """Create a small DataFrame embedded in the plan, so reading it starts no Python worker."""
    struct_type = as_struct_type(schema)
    records = [dict(zip(struct_type.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    )


def array_literal(values: Sequence, array_type: DataType | str) -> Column:
    """Build a single array constant from a long list; `lit` creates one expression per element."""
    return F.from_json(F.lit(json.dumps(values)), array_type)


def has_columns(rows: DataFrame, schema: StructType | str) -> bool:
    """Return whether `rows` has every column in `schema` with a matching type."""
    expected = {
        (field.name, field.dataType.simpleString()) for field in as_struct_type(schema)
    }
    return expected <= set(rows.dtypes)


def conform_to_schema(rows: DataFrame, schema: StructType | str) -> DataFrame:
    """Select, reorder and cast columns to match `schema` exactly."""
    struct_type = as_struct_type(schema)
    return rows.select(*struct_type.names).to(struct_type)


def null_safe_key(columns: Sequence[str]) -> Column:
    """Build a null-safe composite join key from `columns`."""
    return F.to_json(F.struct(*columns))


def evaluate_once(expression: Column) -> Column:
    """Wrap an expensive expression so downstream filters reuse its result without recomputing it.

    Predicate pushdown moves a filter below the projection it depends on and inlines the projected
    expression at every reference. A filter can't be pushed below a generator.
    """
    return F.explode(F.array(expression))


def aggregate_to_rows(rows: DataFrame, structs: Iterable[Column]) -> DataFrame:
    """Compute several structs of aggregates in one pass, and return each as a row."""
    return rows.agg(F.array(*structs).alias("structs")).select(F.inline("structs"))


def stack_columns(rows: DataFrame, columns: Mapping[str, Column]) -> DataFrame:
    """Unpivot the named expressions into `(column_name, value)` rows, dropping null values."""
    values = rows.select(*(value.alias(name) for name, value in columns.items()))
    return values.unpivot([], list(columns), "column_name", "value").dropna(
        subset="value"
    )


def quote_columns(names: Iterable[str]) -> list[str]:
    """Quote column names with backticks so `select` treats special characters literally."""
    return [f"`{name.replace('`', '``')}`" for name in names]


def unique_column_name(rows: DataFrame, name: str) -> str:
    """Return a temporary column name that doesn't collide with any in `rows`, ignoring case."""
    existing_names = {column.lower() for column in rows.columns}
    while name in existing_names:
        name += "_"
    return name
