import zlib
from collections import Counter

import pytest
from pyspark.sql import functions as F

from cleanmart.llm import jobs
from cleanmart.llm.sharding import (
    Shard,
    assign_shards,
    add_shard,
    build_uniform_tree,
    shard_for_key,
    write_shards,
)
from tests.llm.support import DOCS_SCHEMA
from tests.support import assert_same_rows, frame, physical_plan

N_KEYS = 40_000


def count_shard_moves(spark, old_tree, new_tree):
    shard_cols = (shard_for_key(F.col("id"), tree) for tree in (old_tree, new_tree))
    counts = (
        spark.range(N_KEYS)
        .select(*shard_cols)
        .toDF("old", "new")
        .groupBy("old", "new")
        .count()
    )
    return {(old, new): n_keys for old, new, n_keys in counts.collect()}


def test_shard_sizes_are_proportional_to_weights(spark):
    tree = [Shard(0, 0, 0, 1), Shard(0, 0, 1, 2), Shard(0, 1, 2, 3), Shard(1, 0, 3, 4)]
    tree.append(Shard(2, 0, 4, weight=0))
    sizes = {
        old: n_keys for (old, _), n_keys in count_shard_moves(spark, tree, tree).items()
    }
    assert sizes == pytest.approx(
        {n: N_KEYS * (n + 1) / 10 for n in range(4)}, rel=0.05
    )


@pytest.mark.parametrize("n_shards", [1, 7, 40])
def test_add_shard_moves_proportional_share_of_keys_to_new_shard_only(spark, n_shards):
    tree = build_uniform_tree(n_shards)
    moved = {
        pair: n
        for pair, n in count_shard_moves(spark, tree, add_shard(tree)).items()
        if pair[0] != pair[1]
    }
    assert {new for _, new in moved} == {n_shards}
    assert sum(moved.values()) == pytest.approx(N_KEYS / (n_shards + 1), rel=0.1)


def test_add_shard_to_full_tree_returns_next_uniform_tree():
    assert add_shard(build_uniform_tree(40)) == build_uniform_tree(41)


def test_rebalancing_is_limited_to_reweighted_subtrees(spark):
    tree = build_uniform_tree(24)
    reweighted = [tree[0]._replace(weight=1.5), tree[1]._replace(weight=0.5), *tree[2:]]
    assert all(
        old == new or max(old, new) < 4
        for old, new in count_shard_moves(spark, tree, reweighted)
    )
    upweighted = [tree[0]._replace(weight=3), *tree[1:]]
    assert all(
        old == new or tree[new].region == 0
        for old, new in count_shard_moves(spark, tree, upweighted)
    )


@pytest.mark.parametrize(
    "tree", [[], [Shard(0, 0, 1), Shard(1, 0, 1)], [Shard(0, 0, 0, -1)]]
)
def test_invalid_tree_raises_value_error(spark, tree):
    with pytest.raises(ValueError):
        shard_for_key(F.col("id"), tree)


def test_slots_are_contiguous_and_independent_of_partitioning(spark):
    df = spark.range(N_KEYS).select(
        F.when(F.col("id") % 3 > 0, F.col("id")).alias("doc_id")
    )
    inputs = df, df.repartition(3)
    result, repartitioned = (
        assign_shards(input_df, build_uniform_tree(5)).collect() for input_df in inputs
    )
    sizes = Counter(row.shard for row in result)
    expected = {(shard, slot) for shard, size in sizes.items() for slot in range(size)}
    assert {row[1:] for row in result} == expected
    assert Counter(result) == Counter(repartitioned)


def test_written_shards_contain_consecutive_slots_in_order(spark, output):
    sharded = assign_shards(spark.range(200).toDF("doc_id"), build_uniform_tree(2))
    write_shards(sharded, output, rows_per_file=30)
    assert_same_rows(spark.read.parquet(output).select(*sharded.columns), sharded)
    second_part = spark.read.parquet(f"{output}/shard=1/part=1")
    assert [row.slot for row in second_part.collect()] == list(range(30, 60))


def test_job_computes_byte_sizes_without_python_udfs(spark, capsys):
    result = jobs.shard_documents(
        spark, {"documents": frame(spark, DOCS_SCHEMA, [(1, "é😀"), (2, None)])}
    )
    assert sorted(row[:4] for row in result.collect()) == [
        (1, 22, zlib.crc32("é😀".encode()), "key"),
        (2, 16, 0, "key"),
    ]
    assert "Python" not in physical_plan(result, capsys)
