"""Connected components of a graph of ids, by iterative graph contraction.

Each pass assigns every node to the lowest-hashed node among itself and its neighbours, then
rewrites the links (edges) to connect the resulting clusters. A pass removes a constant fraction of
the nodes for any graph shape, so a chain of any length takes a logarithmic number of passes, each
smaller than the last (Łącki, Mirrokni and Włodarczyk, "Connected Components at Scale via Local
Contractions", 2018). High-degree nodes are safe: neighbours are aggregated with `min`, never
collected into a list.
"""

import logging
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cleanmart.operators.skew import hot_keys, remap_values
from cleanmart.runtime.scratch import stage, staged_result

log = logging.getLogger(__name__)

# Stop contracting at this many links (about 4 MB), where one task is faster than another pass.
REMAINDER_LINKS = 250_000
MAX_PASSES = 100


class NotConverged(RuntimeError):
    """The pass limit was reached, so the mapping would be incomplete."""


def undirected_links(pairs: DataFrame) -> DataFrame:
    """Normalize `(id1, id2)` pairs to distinct links with `id1 < id2`, dropping self-loops."""
    sorted_ids = F.least("id1", "id2").alias("id1"), F.greatest("id1", "id2").alias(
        "id2"
    )
    return pairs.filter(F.col("id1") != F.col("id2")).select(*sorted_ids).distinct()


def remap_endpoints(links: DataFrame, mapping: DataFrame) -> DataFrame:
    """Remap both endpoints of each link using a two-column `(old, new)` mapping."""
    id1_remapped = remap_values(links, "id1", mapping)
    return remap_values(id1_remapped, "id2", mapping, hot_keys(links, "id2"))


def connected_components(pairs: DataFrame) -> DataFrame:
    """Map each id linked to another to the smallest id in its component, as `(id, new_id)`.

    `pairs` has columns `id1` and `id2`, and is read more than once. Direction, duplicates,
    self-loops and pairs with a null endpoint are ignored.
    """
    labels = _label_components(
        pairs.select("id1", "id2").filter(F.col("id1") != F.col("id2"))
    )
    return remap_values(labels, "new_id", labels.groupBy("new_id").agg(F.min("id")))


@staged_result
def _label_components(links: DataFrame) -> DataFrame:
    """Return `(id, new_id)`, where `new_id` is an arbitrary representative of the component."""
    mappings = []
    for seed in range(MAX_PASSES):
        mappings.append(stage(choose_representatives(links, seed)))
        links = stage(undirected_links(remap_endpoints(links, mappings[-1])))
        n_links = links.count()
        log.info("Pass %d leaves %d links", len(mappings), n_links)
        if n_links <= REMAINDER_LINKS:
            break
    else:
        raise NotConverged(f"Ids are still being merged after {MAX_PASSES} passes")

    labels = links.coalesce(1).mapInArrow(
        _label_components_locally, mappings[-1].schema
    )
    for mapping in reversed(mappings[1:]):
        labels = stage(remap_values(mapping, "new_id", labels))
    return remap_values(mappings[0], "new_id", labels)


def choose_representatives(links: DataFrame, seed: int) -> DataFrame:
    """Map each `id` to the `new_id` with the lowest seeded hash among itself and its neighbours."""
    hash1, hash2, leader_hash = (
        F.xxhash64(F.lit(seed), name) for name in ("id1", "id2", "leader")
    )
    candidates = links.select(
        F.explode(F.array("id1", "id2")).alias("id"),
        F.when(hash1 < hash2, F.col("id1")).otherwise(F.col("id2")).alias("leader"),
    )
    return candidates.groupBy("id").agg(F.min_by("leader", leader_hash).alias("new_id"))


def _label_components_locally(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Label the components of a small graph using vectorized union-find with path compression."""
    batches = list(batches)
    if not batches:
        return
    endpoints = pa.concat_arrays(
        [batch[name] for name in ("id1", "id2") for batch in batches]
    )
    ids = endpoints.unique().sort()
    left, right = pc.index_in(endpoints, ids).to_numpy().reshape(2, -1)
    parent = np.arange(len(ids))
    while len(left):
        np.minimum.at(parent, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(parent, grandparent := parent[parent]):
            parent = grandparent
        unmerged = parent[left] != parent[right]
        left = parent[left[unmerged]]
        right = parent[right[unmerged]]
    yield pa.record_batch({"id": ids, "new_id": ids.take(parent)})
