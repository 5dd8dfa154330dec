"""Referential integrity checks that find orphaned rows. Null foreign keys always pass."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cleanmart.operators.frames import evaluate_once, quote_columns
from cleanmart.operators.skew import HotKeys, lookup_join

ORPHANED_BY = "orphaned_by"


@dataclass(frozen=True)
class ForeignKey:
    """A foreign key from `column` to the unique column of the same name in `parents`.

    Any other columns of `parents`, such as a surrogate key, are added to the child rows to avoid a
    second join. `hot` optionally specifies the child table's skewed keys.
    """

    column: str
    parent_name: str
    parents: DataFrame
    hot: HotKeys | None = None


def mark_orphans(df: DataFrame, foreign_keys: Sequence[ForeignKey]) -> DataFrame:
    """Add `orphaned_by`: the name of the first foreign key column with no parent row, or null."""
    df = df.withColumn(ORPHANED_BY, F.lit(None).cast("string"))
    for fk in (fk for fk in foreign_keys if fk.column in df.columns):
        joined = lookup_join(
            df, fk.parents.withColumn("_found", F.lit(True)), fk.column, hot=fk.hot
        )
        violation = F.when(F.isnotnull(fk.column) & F.isnull("_found"), fk.column)
        df = joined.withColumn(ORPHANED_BY, F.coalesce(ORPHANED_BY, violation)).drop(
            "_found"
        )
    return df


def mark_orphans_by_key(
    df: DataFrame, foreign_keys: Sequence[ForeignKey], key: str, condition: Column
) -> DataFrame:
    """Apply `mark_orphans` to rows matching `condition`, whose `key` must be unique within `df`.

    Only the key columns are joined to the parents, and the result is joined back on `key`. Rows
    already partitioned by `key` therefore avoid another shuffle for each foreign key.
    """
    fk_columns = [fk.column for fk in foreign_keys if fk.column in df.columns]
    if not fk_columns:
        return mark_orphans(df, foreign_keys)
    other_fk_columns = [name for name in dict.fromkeys(fk_columns) if name != key]
    # Pushing the join's null filter below the shuffle on `key` would prevent exchange reuse.
    ids = df.filter(condition).select(
        evaluate_once(F.col(key)).alias(key), *other_fk_columns
    )
    fk_results = mark_orphans(ids, foreign_keys).drop(*other_fk_columns)
    if fk_results.columns == [key, ORPHANED_BY]:
        fk_results = fk_results.filter(F.isnotnull(ORPHANED_BY))
    marked = df.drop(ORPHANED_BY).join(fk_results, key, "left")
    return marked.select(*quote_columns(dict.fromkeys([*df.columns, *marked.columns])))


def drop_orphans(df: DataFrame, foreign_keys: Sequence[ForeignKey]) -> DataFrame:
    """Return the rows that satisfy every foreign key."""
    for fk in foreign_keys:
        df = mark_orphans(df, [fk]).filter(F.isnull(ORPHANED_BY)).drop(ORPHANED_BY)
    return df


def missing_parents(df: DataFrame, column: str, parent_ids: DataFrame) -> DataFrame:
    """Return `(missing_id, n_rows)` for values of `column` not in the single-column `parent_ids`.

    Uses one aggregation over the union of both inputs, so it tolerates nulls, duplicates and key
    skew. The result is empty if `df` has no such column.
    """
    fk_value = F.col(column) if column in df.columns else F.lit(None)
    child_ids = df.select(fk_value.alias("missing_id"), F.lit(False).alias("is_parent"))
    return (
        child_ids.union(parent_ids.withColumn("is_parent", F.lit(True)))
        .dropna()
        .groupBy("missing_id")
        .agg(F.count("*").alias("n_rows"), F.max("is_parent").alias("has_parent"))
        .filter(~F.col("has_parent"))
        .drop("has_parent")
    )
