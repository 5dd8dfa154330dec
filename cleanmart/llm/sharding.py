"""Assign rows to shards by weighted rendezvous hashing over a tree of regions, racks and shards.

At each level, every child draws an exponential variate from a hash of the row's key and its own
name, with its weight as the rate, and the child with the lowest draw is selected. Selection is thus
proportional to weight, and changing a weight moves rows only into or out of the subtrees that
contain it (Weil et al., "CRUSH", 2006). Only built-in expressions are used.
"""

from collections import defaultdict
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cleanmart.llm.sampling import hash_uniform
from cleanmart.operators.frames import array_literal, quote_columns, unique_column_name

# Rows are numbered in up to 2 ** RANGE_BITS independent hash ranges across all shards.
RANGE_BITS = 15


class Shard(NamedTuple):
    """A leaf of the tree. Rack numbers are local to their region; shard numbers are global."""

    region: int
    rack: int
    number: int
    weight: float = 1.0


def build_uniform_tree(
    n_shards: int, racks_per_region: int = 2, shards_per_rack: int = 4
) -> list[Shard]:
    """Build a tree of equally weighted shards, filling racks and regions in order.

    An additional shard that starts a new region moves rows only to that shard. One added to an
    existing region moves rows into that region, but never between the other regions.
    """
    return [
        Shard(*divmod(number // shards_per_rack, racks_per_region), number)
        for number in range(n_shards)
    ]


def add_shard(tree: Sequence[Shard], weight: float = 1.0) -> list[Shard]:
    """Add a shard in a new region. It takes rows from all other shards; no other rows move."""
    region = max(shard.region for shard in tree)
    number = max(shard.number for shard in tree)
    return [*tree, Shard(region + 1, 0, number + 1, weight)]


def shard_for_key(key: Column, tree: Sequence[Shard]) -> Column:
    """Return the shard number for `key`. Null is treated like any other key."""
    if len({shard.number for shard in tree}) < len(tree):
        raise ValueError("Shard numbers must be unique")
    if any(shard.weight < 0 for shard in tree) or not any(
        shard.weight for shard in tree
    ):
        raise ValueError(
            "Weights must not be negative, and at least one must be positive"
        )

    # Nodes are named by path. A child's `next` is its index in `nodes`, or a leaf's shard number.
    weights: dict[tuple, dict[tuple, float]] = defaultdict(lambda: defaultdict(float))
    for shard in (shard for shard in tree if shard.weight):
        for depth in range(3):
            weights[shard[:depth]][shard[: depth + 1]] += shard.weight
    index_by_path = {path: index for index, path in enumerate(weights)}

    def build_child(path: tuple, weight: float) -> dict:
        name = "/".join(map(str, path))
        return {
            "name": name,
            "weight": weight,
            "next": index_by_path.get(path, path[-1]),
        }

    nodes = [
        [build_child(*child) for child in child_weights.items()]
        for child_weights in weights.values()
    ]
    children = array_literal(
        nodes, "array<array<struct<name: string, weight: double, next: int>>>"
    )

    def score_child(child: Column) -> Column:
        score = (
            -F.log(hash_uniform(child["name"], key.cast("string"))) / child["weight"]
        )
        return F.struct(score.alias("time"), child["next"].alias("next"))

    node = F.lit(index_by_path[()])
    for _level in ("region", "rack", "shard"):
        node = F.array_min(F.transform(children[node], score_child))["next"]
    return node


def assign_shards(
    df: DataFrame, tree: Sequence[Shard], key: str = "doc_id"
) -> DataFrame:
    """Add each row's `shard` and `slot`, a contiguous 0-based index within the shard.

    Slots are ordered by key hash, so each shard is in pseudo-random order. Rows with the same key,
    including null, share a shard and get adjacent slots in arbitrary order. Empty input gives empty
    output.

    To avoid numbering a whole shard in one task, the hash space is split into ranges, each offset
    by the row count of the preceding ranges. Counting scans the key column a second time.
    """
    hash_col, range_col, offset_col = (
        unique_column_name(df, name) for name in ("rank", "stretch", "before")
    )
    bits = max(RANGE_BITS - (len(tree) - 1).bit_length(), 1)
    key_hash = F.xxhash64(F.col(key).cast("string"))
    sort_columns = {hash_col: key_hash, range_col: F.shiftright(key_hash, 64 - bits)}
    sharded = df.withColumns({"shard": shard_for_key(F.col(key), tree), **sort_columns})
    running_total = F.sum("count").over(Window.partitionBy("shard").orderBy(range_col))
    counts = sharded.groupBy("shard", range_col).count()
    offsets = counts.select(
        "shard", range_col, (running_total - F.col("count")).alias(offset_col)
    )
    position = F.row_number().over(
        Window.partitionBy("shard", range_col).orderBy(hash_col, key)
    )
    with_local_slots = sharded.withColumn("slot", position - 1)

    # Safe to broadcast: there is one offset per range, regardless of data size.
    with_offsets = with_local_slots.join(F.broadcast(offsets), ["shard", range_col])
    columns = dict.fromkeys(
        [*sharded.drop(hash_col, range_col, "slot").columns, "slot"]
    )
    return with_offsets.withColumn("slot", F.col("slot") + F.col(offset_col)).select(
        *quote_columns(columns)
    )


def write_shards(
    sharded: DataFrame, output_path: str, rows_per_file: int = 100_000
) -> None:
    """Write the result of `assign_shards` to a new Parquet table partitioned by shard.

    Each `part` sub-partition holds up to `rows_per_file` consecutive slots, in order.
    """
    part_col = unique_column_name(sharded, "part")
    with_parts = sharded.withColumn(part_col, F.floor(F.col("slot") / rows_per_file))
    ordered = with_parts.repartition("shard", part_col).sortWithinPartitions(
        "shard", part_col, "slot"
    )
    ordered.write.partitionBy("shard", part_col).parquet(output_path)
