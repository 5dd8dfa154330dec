"""Cluster near-duplicate documents with an inverted-index join on MinHash signatures.

Each distinct text is added to one posting list per (coordinate, value) of its signature. Two texts
collide on a coordinate with probability equal to their Jaccard similarity, so only pairs with
enough collisions are verified on their full shingle sets. Two optimisations avoid comparing all
pairs in a posting list:

- *Prefix filtering.* If `t` collisions are required, a pair must collide outside each text's
  `t - 1` longest lists. Those lists, which are dominated by boilerplate, are only probed for
  candidate pairs found in the other lists.
- *Component pruning.* Texts known to be connected are not compared. The first pass compares each
  text with the most central text that it shares a list with, which connects a cluster of any size
  in linear time. Later passes skip the largest component of each list and compare the remaining
  texts against a growing portion of the list, until all of it is covered.

Posting lists are split into blocks of bounded size, and a task processes one pair of blocks, a
*tile*, at a time. It emits only edges between components that are not yet connected.
"""

import math
from collections.abc import Iterator
from fractions import Fraction
from functools import cache
from itertools import accumulate, count, pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cleanmart.llm.texts import (
    Texts,
    Words,
    is_run_start,
    group_indices,
    positions_in_group,
    mix64,
    text_digest,
    make_text_udf,
    rebatch_by_group,
    with_struct_fields,
)
from cleanmart.operators.components import connected_components
from cleanmart.operators.frames import unique_column_name
from cleanmart.operators.skew import hot_keys, lookup_join, remap_values
from cleanmart.runtime.scratch import short_lived_shuffles, stage, staged_result

# Target block size: about BLOCK_TEXTS texts, or fewer if they would exceed BLOCK_SHINGLES shingles.
BLOCK_TEXTS = 256
BLOCK_SHINGLES = 200_000

# Number of blocks that each block is compared with in the first pass. It grows by the same factor
# on each later pass, until all blocks are covered.
FIRST_PARTNERS = 16

# A posting list's key is the minimum hash, with the coordinate index in the lowest byte.
_COORDINATE = 0xFF


class MinHashSettings(NamedTuple):
    """When two texts are near duplicates, and how they are looked for.

    A text's set holds its distinct sequences of `shingle_words` words, or all its words as one
    sequence if it has fewer. Words are split at ASCII white space, and A to Z are lower-cased.
    `miss_rate` bounds the chance that a pair of exactly `min_similarity` has too few collisions.
    """

    shingle_words: int = 5
    min_similarity: float = 0.8
    n_coordinates: int = 64
    miss_rate: float = 1e-7

    @property
    def min_collisions(self) -> int:
        n, p = self.n_coordinates, self.min_similarity
        pmf = (math.comb(n, k) * p**k * (1 - p) ** (n - k) for k in range(n))
        return sum(cdf <= self.miss_rate for cdf in accumulate(pmf))

    def shingles(self, text: str) -> set[bytes]:
        words = text.encode().lower().split()
        shifted = (
            words[offset:] for offset in range(min(self.shingle_words, len(words)))
        )
        return set(map(b" ".join, zip(*shifted)))

    def sketch(self, texts: pa.Array) -> dict:
        """Compute each text's distinct shingle count and posting list keys."""
        words = Words.of(Texts.of(pc.ascii_lower(texts)))
        window_starts, hashes = words.windows(self.shingle_words)
        coordinates = np.arange(self.n_coordinates, dtype=np.uint64)
        multipliers = (mix64(coordinates + 1) | 1)[:, None]
        sizes, keys = [], []
        window_bounds = pairwise(np.searchsorted(window_starts, words.offsets).tolist())
        for (start, end), word_bounds in zip(
            window_bounds, pairwise(words.offsets.tolist())
        ):
            shingles = np.sort(hashes[start:end])
            if start == end:
                word_hashes = words.hashes[slice(*word_bounds)]
                shingles = mix64(
                    word_hashes + np.arange(len(word_hashes), dtype=np.uint64)
                ).cumsum()[-1:]
            chunks = (shingles[i : i + 1024] for i in range(0, len(shingles), 1024))
            mins = [(multipliers * chunk).min(axis=1) for chunk in chunks]
            sizes.append(np.count_nonzero(is_run_start(shingles)))
            keys.append(
                (np.min(mins, axis=0) >> 8 << 8 | coordinates).view("i8")
                if mins
                else []
            )
        return {"n_shingles": sizes, "keys": keys}


def group_near_duplicates(
    docs: DataFrame, resemblance: MinHashSettings = MinHashSettings()
) -> DataFrame:
    """Add `n_shingles`, `component_id` and `kept` to a DataFrame with `doc_id` and `text` columns.

    `component_id` is the smallest id in the row's connected component of near duplicates, and
    `kept` is true if it equals the row's `doc_id`. Null and blank texts are never matched. Matching
    uses only the text: duplicate rows get identical results, and a row with a null id is kept only
    if every id in its cluster is null.
    """
    clusters_df = _cluster_near_duplicates(docs, resemblance)
    digest_col = unique_column_name(docs, "digest")
    cluster_col = unique_column_name(docs, "found")
    lookup_df = clusters_df.select(
        "digest", F.struct("n_shingles", "component_id")
    ).toDF(digest_col, cluster_col)
    n_shingles = F.col(cluster_col)["n_shingles"]
    component = F.when(n_shingles > 0, F.col(cluster_col)["component_id"]).otherwise(
        F.col("doc_id")
    )
    is_kept = component.eqNullSafe(F.col("doc_id"))
    joined_df = lookup_join(
        docs.withColumn(digest_col, text_digest()), lookup_df, digest_col
    )
    new_columns = {"n_shingles": n_shingles, "component_id": component, "kept": is_kept}
    return joined_df.withColumns(new_columns).drop(digest_col, cluster_col)


def drop_near_duplicates(
    docs: DataFrame, resemblance: MinHashSettings = MinHashSettings()
) -> DataFrame:
    """Keep one row per `group_near_duplicates` cluster, even if that row has exact duplicates."""
    canonical_df = _cluster_near_duplicates(docs, resemblance).filter("is_first")
    keys_df = canonical_df.select(
        F.concat_ws(" ", "digest", "component_id").alias("key"), "is_first"
    )
    join_key = F.concat_ws(" ", text_digest(), "doc_id").alias("key")
    deduped_df = docs.select(join_key, F.struct(docs["*"]).alias("row")).dropDuplicates(
        ["key"]
    )
    is_blank = ~F.coalesce("row.text", F.lit("")).rlike(r"\S")
    return (
        deduped_df.join(keys_df, "key", "left")
        .filter(F.col("is_first") | is_blank)
        .select("row.*")
    )


def _cluster_near_duplicates(
    docs: DataFrame, resemblance: MinHashSettings
) -> DataFrame:
    """Return `(digest, n_shingles, component_id, is_first)` for each distinct text.

    `is_first` marks the one canonical text of each cluster.
    """
    if (
        not 0
        < resemblance.min_collisions
        <= resemblance.n_coordinates
        <= _COORDINATE + 1
    ):
        raise ValueError(f"{resemblance} has too few or too many coordinates")
    with short_lived_shuffles(docs.sparkSession):
        return _connect(
            docs.select("doc_id", "text", text_digest().alias("digest")), resemblance
        )


@staged_result
def _connect(docs: DataFrame, resemblance: MinHashSettings) -> DataFrame:
    sketch_udf = make_text_udf(resemblance.sketch, "n_shingles long, keys array<long>")
    distinct_df = (
        with_struct_fields(docs, sketch_udf("text"))
        .groupBy("digest")
        .agg(
            F.min("doc_id").alias("doc_id"),
            F.first("n_shingles").alias("n_shingles"),
            F.first("keys").alias("keys"),
        )
    )
    nodes = stage(distinct_df.withColumn("node", F.monotonically_increasing_id()))
    candidates_df = _find_candidate_texts(nodes, resemblance.min_collisions)
    candidate_docs_df = lookup_join(
        docs, candidates_df.select("digest", "node"), "digest", "inner"
    )
    texts = stage(candidate_docs_df.select("node", "text").dropDuplicates(["node"]))

    def merge_components(
        members: DataFrame, n_blocks: DataFrame, stride: Column
    ) -> DataFrame:
        edges_df = _find_verified_links(
            _tiles(members, n_blocks, stride), candidates_df, texts, resemblance
        )
        if edges_df.isEmpty():
            return candidates_df
        return stage(
            remap_values(candidates_df, "component", connected_components(edges_df))
        )

    members = _bucket_by_central_text(candidates_df)
    candidates_df = merge_components(members, _count_blocks(members), F.lit(1))
    for pass_number in count(1):
        members = _cross_component_buckets(candidates_df)
        n_blocks = _count_blocks(members)
        stride = F.ceil(
            (F.col("n_probing") + F.col("n_other")) / FIRST_PARTNERS**pass_number
        )
        candidates_df = merge_components(members, n_blocks, stride)
        if n_blocks.filter(stride > 1).isEmpty():
            break

    canonical = F.min(
        F.struct(F.isnull("doc_id").alias("lacks_id"), "doc_id", "digest")
    ).alias("first")
    canonical_df = stage(candidates_df.groupBy("component").agg(canonical))
    assignments_df = lookup_join(
        candidates_df.select("node", "component"), canonical_df, "component"
    )
    return nodes.join(assignments_df, "node", "left").select(
        "digest",
        "n_shingles",
        F.coalesce("first.doc_id", "doc_id").alias("component_id"),
        (F.coalesce("first.digest", "digest") == F.col("digest")).alias("is_first"),
    )


@staged_result
def _find_candidate_texts(nodes: DataFrame, min_collisions: int) -> DataFrame:
    """Return texts that share at least `min_collisions` posting lists with other texts.

    `keys` holds the keys of those lists, shortest list first. `company` sums the log sizes of the
    prefix lists; a higher value means that the text is more central among its near duplicates.
    """
    postings_df = nodes.select("node", F.explode("keys").alias("key"))
    shared_df = stage(postings_df.groupBy("key").count().filter(F.col("count") > 1))
    sorted_lists = F.sort_array(F.collect_list(F.struct("count", "key"))).alias("lists")
    ranked_df = (
        lookup_join(postings_df, shared_df, "key", "inner")
        .groupBy("node")
        .agg(sorted_lists)
    )
    n_prefix = F.size("lists") - (min_collisions - 1)
    prefix_sizes = F.slice("lists.count", 1, n_prefix)
    centrality = F.aggregate(
        prefix_sizes, F.lit(0.0), lambda acc, size: acc + F.log(size)
    )
    candidates_df = ranked_df.filter(n_prefix > 0).select(
        "node",
        F.col("lists.key").alias("keys"),
        n_prefix.alias("n_prefix"),
        centrality.alias("company"),
    )
    return candidates_df.join(nodes.drop("keys"), "node").withColumn(
        "component", F.col("node")
    )


def _prefix_postings(suspects: DataFrame, *columns: str) -> DataFrame:
    prefix = F.posexplode(F.slice("keys", 1, F.col("n_prefix"))).alias("place", "list")
    return suspects.select("node", "n_shingles", *columns, prefix)


@staged_result
def _bucket_by_central_text(suspects: DataFrame) -> DataFrame:
    """Bucket texts by their most central neighbour, which is the probe side of each bucket."""
    postings_df = _prefix_postings(suspects, "company")
    central = F.max(F.struct("company", "node", "n_shingles")).alias("central")
    joined_df = lookup_join(
        postings_df, stage(postings_df.groupBy("list").agg(central)), "list"
    )
    assignments_df = joined_df.groupBy("node", "n_shingles").agg(
        F.max("central").alias("central")
    )
    pair_members = F.array(
        F.struct("node", "n_shingles", F.lit(False).alias("probes")),
        F.struct("central.node", "central.n_shingles", F.lit(True).alias("probes")),
    )
    pairs_df = assignments_df.filter(F.col("node") != F.col("central.node"))
    members = pairs_df.select(
        F.inline(pair_members), F.col("central.node").alias("list")
    ).distinct()
    return members.withColumn("place", F.lit(0))


@staged_result
def _cross_component_buckets(suspects: DataFrame) -> DataFrame:
    """Return the members of posting lists that span multiple components.

    Texts outside a list's largest component form the probe side. Lists that each contain most of
    the same component are nearly identical, so they are merged into one bucket.
    """
    postings_df = _prefix_postings(suspects, "component")
    counts_df = postings_df.groupBy("list", "component").count()
    list_stats_df = counts_df.groupBy("list").agg(
        F.max(F.struct("count", "component")).alias("largest"),
        F.count("*").alias("n_components"),
    )
    spanning_df = stage(
        list_stats_df.filter(F.col("n_components") > 1).select("list", "largest.*")
    )
    sizes_df = suspects.groupBy("component").agg(F.count("*").alias("size"))
    merged_key = F.when(2 * F.col("count") > F.col("size"), F.xxhash64("component"))
    targets_df = lookup_join(spanning_df, sizes_df, "component").select(
        "list",
        F.col("component").alias("largest"),
        F.coalesce(merged_key, "list").alias("target"),
    )
    is_probe = (F.col("component") != F.col("largest")).alias("probes")
    return (
        lookup_join(postings_df, stage(targets_df), "list", "inner")
        .groupBy("node", "n_shingles", is_probe, F.col("target").alias("list"))
        .agg(F.min("place").alias("place"))
    )


def _count_blocks(members: DataFrame) -> DataFrame:
    """Count the blocks that each posting list needs for its probe and non-probe texts."""
    shingle_fraction = F.col("n_shingles") / BLOCK_SHINGLES
    block_fraction = F.least(
        F.greatest(shingle_fraction, F.lit(1 / BLOCK_TEXTS)), F.lit(1.0)
    )
    n_probing = F.ceil(F.sum(F.when(F.col("probes"), block_fraction))).alias(
        "n_probing"
    )
    n_other = F.ceil(F.sum(F.when(~F.col("probes"), block_fraction))).alias("n_other")
    return stage(members.groupBy("list").agg(n_probing, n_other))


def _tiles(members: DataFrame, n_blocks: DataFrame, stride: Column) -> DataFrame:
    """Pair each probe block with every `stride`-th block of its list, as `(node, tile, place)`."""
    is_probe = F.col("probes")
    n_probing = F.col("n_probing")
    n_other = F.col("n_other")
    node_hash = F.xxhash64("node")
    block = F.when(is_probe, F.pmod(node_hash, n_probing)).otherwise(
        n_probing + F.pmod(node_hash, n_other)
    )
    first = F.pmod(-block, stride)
    last = n_probing + F.when(is_probe, n_other).otherwise(0) - 1
    partners = F.array_remove(
        F.when(first <= last, F.sequence(first, last, stride)), block
    )
    paired_df = lookup_join(members, n_blocks, "list").withColumn(
        "partner", F.explode(partners)
    )
    tile = F.xxhash64("list", F.least(block, "partner"), F.greatest(block, "partner"))
    return paired_df.select("node", tile.alias("tile"), "place")


@staged_result
def _find_verified_links(
    tiles: DataFrame,
    suspects: DataFrame,
    texts: DataFrame,
    resemblance: MinHashSettings,
) -> DataFrame:
    """Return verified edges between components.

    A full text is shuffled to a tile only if it belongs to a candidate pair in that tile.
    """

    def partition_by_tile(df: DataFrame) -> DataFrame:
        return df.repartition("tile").sortWithinPartitions("tile", "node")

    def filter_candidates(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_group(batches, "tile"):
            masks = [
                pairs.any(axis=0)
                for _, pairs in _iter_candidate_pairs(batch, resemblance)
            ]
            yield batch.filter(np.concatenate(masks))

    def verify_candidates(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_group(batches, "tile"):
            edges = [
                edge
                for rows, pairs in _iter_candidate_pairs(batch, resemblance)
                for edge in _verify_pairs(batch[rows], pairs, resemblance)
            ]
            yield pa.record_batch(
                list(np.array(edges, np.int64).reshape(-1, 2).T), ["id1", "id2"]
            )

    tiles = stage(tiles)
    hot_nodes = hot_keys(tiles, "node")
    signatures_df = suspects.select("node", "component", "n_shingles", "keys")
    joined_df = lookup_join(tiles, signatures_df, "node", hot=hot_nodes)
    candidates_df = partition_by_tile(joined_df).mapInArrow(
        filter_candidates, joined_df.schema
    )
    with_text_df = lookup_join(candidates_df, texts, "node", hot=hot_nodes)
    return partition_by_tile(with_text_df).mapInArrow(
        verify_candidates, "id1 long, id2 long"
    )


def _iter_candidate_pairs(
    batch: pa.RecordBatch, resemblance: MinHashSettings
) -> Iterator[tuple[slice, np.ndarray]]:
    """Yield each tile's row slice and a boolean matrix of its candidate pairs.

    A pair is assigned to the shortest list that it collides in, so that it is verified only once.
    """
    keys = batch["keys"].flatten().to_numpy()
    sizes = batch["keys"].value_lengths().to_numpy()
    indices = group_indices(sizes), keys & _COORDINATE
    signatures = np.zeros((len(batch), resemblance.n_coordinates), np.int64)
    signatures[indices] = keys

    # Each collision scores 1, but one in a list ranked before this tile's disqualifies the pair.
    scores = np.zeros(signatures.shape, np.int16)
    is_earlier = positions_in_group(sizes) < np.repeat(batch["place"].to_numpy(), sizes)
    scores[indices] = np.where(is_earlier, -resemblance.n_coordinates, 1)

    component = batch["component"].to_numpy()
    n_shingles = batch["n_shingles"].to_numpy()
    tile_starts = np.flatnonzero(is_run_start(batch["tile"].to_numpy())).tolist()
    min_collisions = resemblance.min_collisions
    for rows in map(slice, tile_starts, [*tile_starts[1:], len(batch)]):
        collisions = signatures[rows, None] == signatures[rows]
        count_mask = (collisions * scores[rows]).sum(
            axis=2, dtype=np.int32
        ) >= min_collisions
        size_mask = (
            n_shingles[rows, None] + 1 > resemblance.min_similarity * n_shingles[rows]
        )
        is_candidate = count_mask & size_mask
        yield rows, is_candidate & is_candidate.T & (
            component[rows, None] != component[rows]
        )


def _verify_pairs(
    tile: pa.RecordBatch, pairs: np.ndarray, resemblance: MinHashSettings
) -> Iterator[tuple]:
    """Yield component edges for candidate pairs whose exact Jaccard similarity meets the threshold.

    Pairs that are already connected are skipped.
    """
    get_shingles = cache(lambda row: resemblance.shingles(tile["text"][row].as_py()))
    num, denom = Fraction(str(resemblance.min_similarity)).as_integer_ratio()
    component = tile["component"].to_numpy()
    roots = component.copy()
    for left in range(len(tile) - 1):
        remaining = slice(left + 1, None)
        is_pending = pairs[left, remaining] & (roots[remaining] != roots[left])
        for right in np.flatnonzero(is_pending) + remaining.start:
            if roots[left] != roots[right]:
                left_set = get_shingles(left)
                right_set = get_shingles(int(right))
                n_common = len(left_set & right_set)
                if denom * n_common >= num * (
                    len(left_set) + len(right_set) - n_common
                ):
                    roots[roots == roots[right]] = roots[left]
                    yield component[left], component[right]
