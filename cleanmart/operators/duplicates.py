"""Deduplicate rows, detect duplicate keys, and find groups and pairs of matching records."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cleanmart.operators.frames import null_safe_key, quote_columns
from cleanmart.operators.skew import HotKeys, hot_keys, is_hot, lookup_join
from cleanmart.runtime.scratch import stage
from cleanmart.runtime.session import task_slots

RECORDS_PER_BLOCK = 1_000
PAIRS_PER_TASK = 20_000_000
MAX_PAIR_TASKS = 200_000

CELLS_PER_TASK = 2_000_000


def distinct_rows(rows: DataFrame) -> DataFrame:
    """Deduplicate rows in tasks of about `CELLS_PER_TASK` values, regardless of table size.

    Map-side aggregation would hold a whole input split in memory, so it is used only for the few
    heavily duplicated rows. `rows` is read several times.
    """
    columns = quote_columns(rows.columns)
    n_tasks = max(
        task_slots(rows.sparkSession), rows.count() * len(columns) // CELLS_PER_TASK
    )
    row_hash = F.xxhash64(*columns)
    hot = hot_keys(rows, row_hash)
    if not hot:
        return rows.repartition(n_tasks, *columns).distinct()
    is_hot_row = is_hot(row_hash, hot)
    non_hot_rows = rows.filter(~is_hot_row).repartition(n_tasks, *columns)
    return non_hot_rows.distinct().unionByName(rows.filter(is_hot_row).distinct())


def distinct_versions(
    rows: DataFrame, key: Column, hot: HotKeys | None = None
) -> DataFrame:
    """Drop exact duplicates and flag keys with multiple versions, shuffling each row only once.

    Adds `record_id` (the key), `n_copies` (the row's occurrence count) and `key_is_shared` (whether
    a different row has the same key). All comparisons are null-safe.
    """
    keyed = rows.withColumn("record_id", key)
    hot = hot_keys(rows, key) if hot is None else hot
    if not hot:
        return _versions_of_ordinary_keys(keyed)
    is_hot_key = is_hot(F.col("record_id"), hot)
    return _versions_of_ordinary_keys(keyed.filter(~is_hot_key)).unionByName(
        _versions_of_hot_keys(keyed.filter(is_hot_key))
    )


def _versions_of_ordinary_keys(rows: DataFrame) -> DataFrame:
    """Deduplicate with a window per key, where a single sort makes duplicates adjacent."""
    # Ranking by one struct costs half as much as ranking by its columns.
    packed = rows.select(
        F.struct(*rows.drop("record_id").columns).alias("row"), "record_id"
    )
    ordered_window = Window.partitionBy("record_id").orderBy("row")
    full_window = ordered_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    ranked = packed.select(
        "*",
        F.row_number().over(ordered_window).alias("position"),
        F.rank().over(ordered_window).alias("first_copy"),
        F.count("*").over(ordered_window).alias("last_copy"),
        F.count("*").over(full_window).alias("n_rows"),
    )
    n_copies = F.col("last_copy") - F.col("first_copy") + 1
    return ranked.filter(F.col("position") == F.col("first_copy")).select(
        "row.*",
        "record_id",
        n_copies.alias("n_copies"),
        (F.col("n_rows") > n_copies).alias("key_is_shared"),
    )


def _versions_of_hot_keys(rows: DataFrame) -> DataFrame:
    """Deduplicate hot keys with map-side aggregation, partitioning by all columns to avoid skew."""
    row_counts = rows.groupBy(*rows.columns).agg(F.count("*").alias("n_copies"))
    # This no-op filter keeps the count in both branches below, so they reuse one shuffle.
    versions = row_counts.filter(F.col("n_copies") > 0)
    hot_key_flags = versions.groupBy(F.col("record_id").alias("_counted")).agg(
        (F.count("*") > 1).alias("key_is_shared")
    )
    join_condition = F.col("record_id").eqNullSafe(F.col("_counted"))
    return versions.join(F.broadcast(hot_key_flags), join_condition).drop("_counted")


def describe_duplicate_keys(rows: DataFrame, key: Column) -> DataFrame:
    """Return one row per non-null key that occurs more than once.

    Reports `n_rows`, `n_versions` and `differing`, the columns that differ between versions.
    """
    duplicates = distinct_versions(rows, key).filter(
        F.col("record_id").isNotNull()
        & ((F.col("n_copies") > 1) | F.col("key_is_shared"))
    )
    n_versions = F.count("*")
    differing_columns = [
        F.when(
            (F.min(name) != F.max(name)) | F.count(name).between(1, n_versions - 1),
            name,
        )
        for name in rows.columns
    ]
    return duplicates.groupBy("record_id").agg(
        F.sum("n_copies").alias("n_rows"),
        n_versions.alias("n_versions"),
        F.when(n_versions > 1, F.concat_ws(",", *differing_columns)).alias("differing"),
    )


def min_record(columns: Sequence[str]) -> Column:
    """Aggregate a group to its first record ordered by `columns`, nulls last, as a struct."""
    nulls_last = (F.struct(F.isnull(name), name) for name in columns)
    return F.min_by(F.struct(*columns), F.struct(*nulls_last))


def latest_value(column: str, order_by: Sequence[str]) -> Column:
    """Aggregate a group to the last non-null value of `column`, ordered by `order_by`."""
    return F.max_by(column, F.when(F.isnotnull(column), F.struct(*order_by)))


def matching_groups(
    rows: DataFrame, id_column: str, match_on: Sequence[str]
) -> DataFrame:
    """Return the distinct `(id, *match_on)` rows that match another id on all `match_on` columns.

    Adds `first_id` (the smallest id in the group) and `group_size`. Matching is null-safe.
    """
    records = rows.dropna(subset=id_column).select(id_column, *match_on)
    members = stage(records.distinct()).withColumn("group", null_safe_key(match_on))
    groups = members.groupBy("group").agg(
        F.min(id_column).alias("first_id"), F.count("*").alias("group_size")
    )
    return lookup_join(
        members, groups.filter(F.col("group_size") > 1), "group", "inner"
    ).drop("group")


def matching_pairs(
    rows: DataFrame, id_column: str, match_on: Sequence[str], report: Sequence[str] = ()
) -> DataFrame:
    """Return distinct `(id1, id2, *report)` pairs, with `id1 < id2`, matching on all of `match_on`.

    Matching is null-safe, and `report` is a subset of `match_on`. The output is inherently
    quadratic in group size, so use `matching_groups` unless the pairs themselves are needed. To
    avoid skew, large groups are split into blocks, and each pair of blocks is joined separately.
    """
    members = stage(
        matching_groups(rows, id_column, match_on).select(
            F.col(id_column).alias("id"),
            null_safe_key(match_on).alias("group"),
            F.col("group_size").alias("size"),
            *report,
        )
    )
    keyed = members.withColumn("owner", null_safe_key(["id", *report]))
    memberships = keyed.groupBy("owner").agg((F.count("*") > 1).alias("in_several"))
    flagged = stage(lookup_join(keyed, memberships, "owner").drop("owner"))

    n_pairs = flagged.agg(F.sum((F.col("size") - 1) / 2)).first()[0] or 0
    n_tasks = max(
        task_slots(rows.sparkSession),
        min(int(n_pairs / PAIRS_PER_TASK), MAX_PAIR_TASKS),
    )

    # A pair can repeat only if both ids are in multiple groups, so only those pairs are shuffled.
    columns = ["id1", "id2", *report]
    unique_pairs = (
        _join_blocks(flagged, n_tasks).filter(~F.col("may_repeat")).select(*columns)
    )
    possible_duplicates = _join_blocks(flagged.filter("in_several"), n_tasks).select(
        *columns
    )
    return unique_pairs.unionByName(possible_duplicates.distinct())


def _join_blocks(members: DataFrame, n_tasks: int) -> DataFrame:
    """Pair the members of each group by joining block i with block j, for every i <= j."""
    n_blocks = F.ceil(F.col("size") / RECORDS_PER_BLOCK)
    block = F.pmod(F.xxhash64("id"), n_blocks)
    join_keys = ["group", "i", "j"]
    left = members.select(
        "*", block.alias("i"), F.explode(F.sequence(block, n_blocks - 1)).alias("j")
    )
    right = members.select(
        "group",
        F.explode(F.sequence(F.lit(0), block)).alias("i"),
        block.alias("j"),
        F.col("id").alias("other_id"),
        F.col("in_several").alias("other_in_several"),
    )
    # Size partitions by the number of output pairs; adaptive execution sees only the input size.
    joined = left.repartition(n_tasks, *join_keys).join(
        right.repartition(n_tasks, *join_keys).hint("merge"), join_keys
    )
    return joined.filter(
        (F.col("i") < F.col("j")) | (F.col("id") < F.col("other_id"))
    ).withColumns(
        {
            "id1": F.least("id", "other_id"),
            "id2": F.greatest("id", "other_id"),
            "may_repeat": F.col("in_several") & F.col("other_in_several"),
        }
    )
