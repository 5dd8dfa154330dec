"""Shortest-path distance, in hops, from each id to its origin: the smallest id in its component.

A breadth-first search would need one Spark job per link (edge) in the longest chain. Instead:

* Components within a size limit are searched in memory, many per task.
* Larger ones are contracted recursively. Low-degree nodes are replaced by weighted shortcuts
  between their neighbours, and their distances are later derived from those of the neighbours
  (Miller and Reif, "Parallel Tree Contraction and Its Application", 1985). Chains, ladders, cycles
  and stars lose a constant fraction of their links at each level.
* Whatever can't be contracted is partitioned into connected blocks of bounded size. Each pass
  propagates distances through whole blocks, so a path takes one pass per block, not per link.

Links here are `(new_id, id1, id2, length)` with `id1 < id2`, where `new_id` is the component id.
"""

import logging
from itertools import count

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cleanmart.operators.components import (
    choose_representatives,
    connected_components,
    remap_endpoints,
    undirected_links,
)
from cleanmart.operators.frames import union_all
from cleanmart.operators.skew import hot_keys, lookup_join, remap_values
from cleanmart.runtime.scratch import stage, staged_result
from cleanmart.runtime.session import task_slots

log = logging.getLogger(__name__)

LINKS_PER_TASK = 250_000

# Contract nodes up to this degree, as long as each level removes this fraction of the links.
MAX_REMOVED_DEGREE = 8
MIN_REDUCTION_RATIO = 0.05

MAX_SEPARATE_PASSES = 16


def hops_to_min_id(pairs: DataFrame) -> DataFrame:
    """Return `(id, new_id, hops)` for each id linked to another by the `(id1, id2)` pairs."""
    links = stage(undirected_links(pairs))
    components = connected_components(links).withColumnRenamed("id", "id1")
    labelled = stage(
        lookup_join(links, components, "id1").withColumn("length", F.lit(1))
    )
    return _compute_distances(labelled, level=0)


def _compute_distances(links: DataFrame, level: int) -> DataFrame:
    n_links = links.count()
    sizes = links.groupBy("new_id").count()
    oversized = sizes.filter(F.col("count") > LINKS_PER_TASK).select("new_id")
    n_tasks = max(task_slots(links.sparkSession), n_links // LINKS_PER_TASK)
    log.info("Level %d has %d links", level, n_links)
    if n_links <= LINKS_PER_TASK or oversized.isEmpty():
        return _search_components(links, n_tasks)

    oversized = stage(oversized)
    hot = hot_keys(links, "new_id")
    small = lookup_join(links, oversized, "new_id", "anti", hot)
    large = stage(lookup_join(links, oversized, "new_id", "semi", hot))
    origins = oversized.select(
        F.col("new_id").alias("id"), "new_id", F.lit(0).alias("hops")
    )
    return _search_components(small, n_tasks).unionByName(
        _contract_and_search(large, origins, level)
    )


@staged_result
def _contract_and_search(links: DataFrame, origins: DataFrame, level: int) -> DataFrame:
    removed_nodes = stage(_removable_ids(links, level))
    contracted = stage(_contract_nodes(links, removed_nodes))
    if contracted.count() > (1 - MIN_REDUCTION_RATIO) * links.count():
        return _search_blocks(_assign_blocks(links), origins)

    # An origin may lose all its links, so origins are not taken from the contracted graph.
    distances = stage(
        _compute_distances(contracted, level + 1)
        .filter(F.col("hops") > 0)
        .unionByName(origins)
    )
    arcs = removed_nodes.select("id", "new_id", F.inline("arcs"))
    candidates = lookup_join(
        arcs, distances.select(F.col("id").alias("neighbour"), "hops"), "neighbour"
    )
    hops = F.min(F.col("hops") + F.col("length")).alias("hops")
    return distances.unionByName(candidates.groupBy("id", "new_id").agg(hops))


def _removable_ids(links: DataFrame, seed: int) -> DataFrame:
    """Select an independent set of low-degree nodes with their `arcs`, preferring lower degrees."""
    forward = F.struct(F.col("id1").alias("id"), F.col("id2").alias("neighbour"))
    backward = F.struct(F.col("id2").alias("id"), F.col("id1").alias("neighbour"))
    arcs = links.select("new_id", "length", F.inline(F.array(forward, backward)))
    degrees = arcs.filter(F.col("id") != F.col("new_id")).groupBy("id").count()
    low_degree = degrees.filter(F.col("count") <= MAX_REMOVED_DEGREE).select("id")
    adjacency = F.sort_array(F.collect_list(F.struct("neighbour", "length"))).alias(
        "arcs"
    )
    candidates = stage(
        lookup_join(arcs, low_degree, "id", "semi")
        .groupBy("id", "new_id")
        .agg(adjacency)
    )

    priority = F.struct(
        F.size("arcs").alias("degree"), F.xxhash64(F.lit(seed), "id").alias("lot")
    )
    neighbour_priorities = (
        candidates.select(
            F.explode("arcs.neighbour").alias("id"), priority.alias("rival")
        )
        .groupBy("id")
        .agg(F.min("rival").alias("rival"))
    )
    is_local_min = F.col("rival").isNull() | (priority < F.col("rival"))
    return (
        candidates.join(neighbour_priorities, "id", "left")
        .filter(is_local_min)
        .drop("rival")
    )


def _contract_nodes(links: DataFrame, removed_nodes: DataFrame) -> DataFrame:
    """Replace `removed_nodes` with shortcut links that preserve distances between other nodes."""
    remaining = links
    for endpoint in ("id1", "id2"):
        removed_ids = removed_nodes.select(F.col("id").alias(endpoint))
        remaining = lookup_join(
            remaining, removed_ids, endpoint, "anti", hot_keys(links, endpoint)
        )
    later_arcs = F.slice("arcs", F.col("place") + 2, MAX_REMOVED_DEGREE)
    shortcuts = (
        removed_nodes.select("*", F.posexplode("arcs").alias("place", "lower"))
        .withColumn("higher", F.explode(later_arcs))
        .select(
            "new_id",
            F.col("lower.neighbour").alias("id1"),
            F.col("higher.neighbour").alias("id2"),
            (F.col("lower.length") + F.col("higher.length")).alias("length"),
        )
    )
    min_length = F.min("length").alias("length")
    return (
        remaining.unionByName(shortcuts).groupBy("new_id", "id1", "id2").agg(min_length)
    )


@staged_result
def _assign_blocks(links: DataFrame) -> DataFrame:
    """Assign each link a `block`: the largest cluster that contains it and fits in one task.

    Clusters grow by the same contraction used for connected components. Links of a high-degree
    node that fit in no cluster stay in their initial hash buckets.
    """
    hash_bucket = F.pmod(
        F.xxhash64("id1", "id2"), F.lit(2 * links.count() // LINKS_PER_TASK + 1)
    )
    assigned = links.withColumns({"cluster": F.col("id1"), "block": hash_bucket})
    cluster_links = links.select("id1", "id2")
    for seed in count():
        representatives = stage(choose_representatives(cluster_links, seed))
        merged = stage(remap_values(assigned, "cluster", representatives))
        small_clusters = (
            merged.groupBy("cluster").count().filter(F.col("count") <= LINKS_PER_TASK)
        )
        block_ids = stage(
            small_clusters.select(
                "cluster", F.xxhash64(F.lit(seed), "cluster").alias("larger")
            )
        )
        if block_ids.isEmpty():
            return assigned.drop("cluster")
        block = F.coalesce("larger", "block")
        assigned = (
            lookup_join(merged, block_ids, "cluster")
            .withColumn("block", block)
            .drop("larger")
        )
        cluster_links = stage(
            undirected_links(remap_endpoints(cluster_links, representatives))
        )


def _search_blocks(links: DataFrame, origins: DataFrame) -> DataFrame:
    """Repeatedly search the blocks containing nodes whose distance improved, until convergence."""
    members = stage(
        links.select("block", F.explode(F.array("id1", "id2")).alias("id")).distinct()
    )
    updates = [origins]
    for n_passes in count(1):
        log.info("Pass %d over the blocks", n_passes)
        # Represent each known distance within a block as a direct link to the origin.
        origin_links = members.join(updates[-1], "id").select(
            "block",
            "new_id",
            F.col("new_id").alias("id1"),
            F.col("id").alias("id2"),
            F.col("hops").alias("length"),
        )
        active_links = links.join(
            origin_links.select("block").distinct(), "block", "semi"
        )
        candidates = _min_hops(
            _search(active_links.unionByName(origin_links), F.col("block")), "hops"
        )
        distances = _min_hops(union_all(updates), "best")
        is_shorter = F.isnull("best") | (F.col("hops") < F.col("best"))
        improved = stage(
            candidates.join(distances, ["id", "new_id"], "left")
            .filter(is_shorter)
            .drop("best")
        )
        if improved.isEmpty():
            return distances.withColumnRenamed("best", "hops")
        if len(updates) == MAX_SEPARATE_PASSES:
            updates = [stage(distances.withColumnRenamed("best", "hops"))]
        updates.append(improved)


def _min_hops(distances: DataFrame, name: str) -> DataFrame:
    return distances.groupBy("id", "new_id").agg(F.min("hops").alias(name))


def _search_components(links: DataFrame, n_tasks: int) -> DataFrame:
    bucketed = links.withColumn(
        "bundle", F.pmod(F.xxhash64("new_id"), F.lit(4 * n_tasks))
    )
    return _search(bucketed.repartition(n_tasks, "bundle"), F.col("bundle"))


def _search(links: DataFrame, group: Column) -> DataFrame:
    id_type = links.schema["new_id"].dataType.simpleString()
    schema = f"id {id_type}, new_id {id_type}, hops int"
    return links.groupBy(group).applyInArrow(_shortest_paths, schema)


def _shortest_paths(links: pa.Table) -> pa.Table:
    """Compute shortest paths from all origins at once, relaxing the frontier's arcs each step."""
    endpoints = pa.chunked_array([*links["id1"].chunks, *links["id2"].chunks])
    ids = endpoints.unique()
    src = pc.index_in(endpoints, ids).to_numpy()
    order = src.argsort()
    dst = np.roll(src, len(links))[order]
    lengths = np.tile(links["length"], 2)[order]
    degrees = np.bincount(src)
    arc_offsets = degrees.cumsum() - degrees

    hops = np.full(len(ids), np.iinfo(np.int64).max)
    frontier = pc.index_in(links["new_id"].unique(), ids).to_numpy()
    hops[frontier] = 0
    while len(frontier):
        arc_counts = degrees[frontier]
        shifts = arc_offsets[frontier] - (arc_counts.cumsum() - arc_counts)
        arcs = np.repeat(shifts, arc_counts) + np.arange(arc_counts.sum())
        candidate_hops = np.repeat(hops[frontier], arc_counts) + lengths[arcs]
        targets = dst[arcs]
        frontier = np.unique(targets[candidate_hops < hops[targets]])
        np.minimum.at(hops, targets, candidate_hops)

    reached = np.flatnonzero(hops < np.iinfo(np.int64).max)
    origins = links["new_id"].take(order[arc_offsets[reached]] % len(links))
    return pa.table(
        {"id": ids.take(reached), "new_id": origins, "hops": np.int32(hops[reached])}
    )
