"""Test general operators against brute-force results, on the default and skew-handling paths."""

import random
import re
from collections import Counter
from itertools import combinations

import pytest
from pyspark.sql import functions as F

from cleanmart.operators import numbering, skew
from cleanmart.operators.duplicates import (
    describe_duplicate_keys,
    distinct_versions,
    matching_pairs,
    min_record,
)
from cleanmart.operators.merging import find_new_rows, not_in, upsert
from cleanmart.operators.numbering import number_groups, number_rows
from cleanmart.operators.ranking import descending_order, rank_by_count, top_n_per_group
from cleanmart.runtime.scratch import stage
from tests.support import assert_same_rows, frame, physical_plan


@pytest.mark.parametrize("how", ["left", "inner", "semi", "anti"])
def test_salted_lookup_join_matches_unsalted_join(spark, as_if_huge, how):
    keys = [1] * 30 + [None] * 20 + [9] * 10 + [2, 3, 4]
    df = frame(
        spark, "id int, key bigint", [(i % 7, key) for i, key in enumerate(keys)]
    )
    lookup_df = frame(
        spark, "key bigint, label string", [(1, "hot"), (2, "cold"), (5, "unused")]
    )
    assert set(skew.hot_keys(df, "key")) == {1, None, 9}
    joined_df = skew.lookup_join(df, lookup_df, "key", how)
    assert_same_rows(
        joined_df, df.join(lookup_df, "key", how).select(*joined_df.columns)
    )


def test_lookup_join_spreads_hot_key_across_partitions(spark):
    key = F.when(F.col("id") % 3 == 0, 0).otherwise(F.col("id"))
    df = spark.range(600_000).withColumn("key", key)
    lookup_df = spark.range(600_000).select(F.col("id").alias("key")).hint("merge")
    joined_df = skew.lookup_join(df, lookup_df, "key", "inner").withColumn(
        "task", F.spark_partition_id()
    )
    hot_counts_df = joined_df.groupBy("task").agg(
        F.count_if(F.col("key") == 0).alias("n")
    )
    max_count, total_count = hot_counts_df.agg(F.max("n"), F.sum("n")).first()
    assert total_count == 200_000
    assert max_count < total_count / 2


def test_distinct_versions_counts_duplicates_and_flags_key_conflicts(spark, any_scale):
    rng = random.Random(1)
    records = [
        (rng.choice([1, 1, 1, None, *range(2, 9)]), rng.choice(["a", "b", None]))
        for _ in range(60)
    ] + [(50, "copy")] * 20
    counts = Counter(records)
    n_versions = Counter(key for key, _ in counts)
    expected = [
        (*record, record[0], n, n_versions[record[0]] > 1)
        for record, n in counts.items()
    ]
    df = frame(spark, "key bigint, value string", records)
    assert_same_rows(distinct_versions(df, F.col("key")), expected)


def test_describe_duplicate_keys_distinguishes_exact_duplicates_from_conflicts(spark):
    records = [(1, "a", 5)] * 2 + [
        (2, "a", 5),
        (2, None, 5),
        (3, "a", 5),
        (None, "a", 1),
    ]
    df = frame(spark, "id bigint, name string, size int", [*records, (None, "b", 1)])
    expected = [(1, 2, 1, None), (2, 2, 2, "name")]
    assert_same_rows(describe_duplicate_keys(df, F.col("id")), expected)


def test_min_record_orders_nulls_last(spark):
    df = frame(spark, "a string, b int", [(None, 1), ("z", None), ("z", 7), ("я", 0)])
    assert df.agg(min_record(["a", "b"])).first()[0] == ("z", 7)


def test_matching_pairs_returns_each_pair_exactly_once(spark, any_scale):
    rng = random.Random(2)
    choices = [None, *range(25)], ["a", "a", "", None], ["x", None]
    records = [tuple(map(rng.choice, choices)) for _ in range(90)]
    records_with_id = [record for record in records if record[0] is not None]
    expected = {
        (min(a[0], b[0]), max(a[0], b[0]), a[2])
        for a, b in combinations(records_with_id, 2)
        if a[0] != b[0] and a[1:] == b[1:]
    }
    df = frame(spark, "id bigint, name string, kind string", records)
    assert_same_rows(matching_pairs(df, "id", ["name", "kind"], ["kind"]), expected)


@pytest.mark.parametrize("n_partitions", [1, 7])
def test_number_rows_orders_by_key_regardless_of_partitioning(
    spark, any_scale, n_partitions
):
    ids = random.Random(3).sample(range(-5_000, 5_000), 3_000) + [2**63 - 1, -(2**63)]
    df = frame(spark, "id bigint", [(row_id,) for row_id in ids]).repartition(
        n_partitions
    )
    assert_same_rows(
        number_rows(df, "id", "key", start=10), enumerate(sorted(ids), start=10)
    )


def test_number_rows_avoids_single_partition_shuffle(spark, capsys):
    numbered_df = number_rows(spark.range(5_000), "id", "n")
    assert "SinglePartition" not in physical_plan(numbered_df, capsys)


def test_number_rows_balances_partitions_for_skewed_key_distribution(
    spark, monkeypatch
):
    monkeypatch.setattr(numbering, "MAX_ROWS_PER_RANGE", 2_000)
    cubes_df = spark.range(40_000).select(
        (F.col("id") * F.col("id") * F.col("id")).alias("id")
    )
    sizes_df = (
        number_rows(cubes_df, "id", "n")
        .groupBy(F.spark_partition_id())
        .agg(F.count("n"))
    )
    assert max(size for _, size in sizes_df.collect()) < 3_000


def test_number_rows_handles_empty_input(spark):
    assert number_rows(frame(spark, "id bigint", []), "id", "key").isEmpty()


def test_groups_are_numbered_in_code_point_order(spark, as_if_huge):
    names = ["b", "", "B", "я", "🎁", "＊", 'q"\\', "b", "b", "b", None, None, None]
    group_numbers = {name: n for n, name in enumerate(sorted(set(names) - {None}))}
    df = frame(spark, "name string", [(name,) for name in names])
    assert_same_rows(
        number_groups(df, "name", "n"), zip(names, map(group_numbers.get, names))
    )


def test_rank_by_count_assigns_same_rank_to_ties(spark):
    counts_df = frame(spark, "item string, n bigint", zip("abcde", [9, 9, 5, 0, 0]))
    expected = [
        ("a", 1, 0.0),
        ("b", 1, 0.0),
        ("c", 3, 0.5),
        ("d", 4, 0.75),
        ("e", 4, 0.75),
    ]
    assert_same_rows(rank_by_count(counts_df, "n").drop("n"), expected)
    assert_same_rows(
        rank_by_count(counts_df.limit(1), "n").select("percent_rank"), [(0.0,)]
    )


def test_top_n_per_group_applies_limit_before_shuffle(spark, capsys):
    records = [("g", None, 5), ("g", "b", 5), ("g", "c", 4), ("h", "d", 1)]
    df = frame(spark, "genre string, album string, n int", records)
    top_albums_df = top_n_per_group(df, ["genre"], descending_order("n", "album"), 2)
    assert "Partial" in physical_plan(top_albums_df, capsys)
    assert_same_rows(
        top_albums_df, [("g", "b", 5, 1), ("g", None, 5, 2), ("h", "d", 1, 1)]
    )


def test_find_new_rows_broadcasts_small_batch_to_avoid_shuffling_target(spark, capsys):
    source_df = stage(frame(spark, "id bigint", [(5,), (-1,)]))
    new_df = find_new_rows(spark.range(5_000_000), source_df, "id")
    assert re.search("BroadcastHashJoin .* LeftSemi", physical_plan(new_df, capsys))
    assert_same_rows(new_df, [(-1,)])


def test_upsert_preserves_surrogate_keys_and_updates_only_changed_rows(spark):
    target_df = frame(
        spark,
        "key bigint, id bigint, name string, loaded int",
        [(1, 10, "same", 0), (2, 20, "old", 0), (5, 30, None, 0), (4, 40, "absent", 0)],
    )
    source_df = frame(
        spark,
        "id bigint, name string, loaded int",
        [(10, "same", 1), (20, None, 1), (30, None, 1), (7, "b", 1), (6, "a", 1)],
    )
    assert_same_rows(
        upsert(target_df, source_df, "id", "key", ["name"]),
        [
            (1, 10, "same", 0, "unchanged"),
            (2, 20, None, 1, "updated"),
            (5, 30, None, 0, "unchanged"),
            (4, 40, "absent", 0, "unchanged"),
            (6, 6, "a", 1, "inserted"),
            (7, 7, "b", 1, "inserted"),
        ],
    )


@pytest.mark.parametrize("others", [[], [1, 1], [1, None]])
def test_not_in_matches_sql_null_semantics(spark, others):
    df, excluded_df = (
        frame(spark, "key int", zip(keys)) for keys in ([1, 2, None], others)
    )
    expected_df = spark.sql(
        "SELECT * FROM {a} WHERE key NOT IN (TABLE {b})", a=df, b=excluded_df
    )
    assert_same_rows(not_in(df, excluded_df, "key"), expected_df)


def test_hot_keys_by_column_samples_multiple_columns(spark, as_if_huge):
    records = [(7, str(n)) for n in range(300)] + [(n, None) for n in range(300)]
    df = frame(spark, "a int, b string", records)
    assert [
        set(keys) for keys in skew.hot_keys_by_column(df, ["a", "b", F.length("b") > 9])
    ] == [
        {7},
        {None},
        {False, None},
    ]
