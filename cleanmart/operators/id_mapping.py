"""Build `(id, new_id)` mappings from each of an entity's ids to its canonical (smallest) id."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cleanmart.operators.components import (
    connected_components,
    remap_endpoints,
    undirected_links,
)
from cleanmart.operators.skew import hot_keys, lookup_join, remap_values
from cleanmart.runtime.scratch import stage


def linked_ids(links: DataFrame) -> DataFrame:
    """Return one `id` row per non-null endpoint of the `(id1, id2)` links."""
    return links.select(F.explode(F.array("id1", "id2")).alias("id")).dropna()


def build_id_mapping(links: DataFrame, other_ids: DataFrame | None = None) -> DataFrame:
    """Map the ids in `links` and in the one-column `other_ids`. Unlinked ids map to themselves."""
    ids = (
        linked_ids(links)
        if other_ids is None
        else linked_ids(links).union(other_ids.dropna())
    )
    candidates = ids.withColumn("new_id", F.col("id")).unionByName(
        connected_components(links)
    )
    return candidates.groupBy("id").agg(F.min("new_id").alias("new_id"))


def merge_links(mapping: DataFrame, links: DataFrame) -> DataFrame:
    """Merge new links into an existing mapping, returning `(id, previous_id, new_id)` for every id.

    The old links are not needed. New links are remapped to the existing canonical ids, so the
    graph to resolve is no larger than the new batch.
    """
    id_updates = connected_components(
        stage(undirected_links(remap_endpoints(links, mapping)))
    )
    previous_mapping = mapping.withColumnRenamed("new_id", "previous_id")
    all_ids = previous_mapping.join(linked_ids(links).distinct(), "id", "full")
    initial_mapping = all_ids.withColumn("new_id", F.coalesce("previous_id", "id"))
    return remap_values(
        initial_mapping, "new_id", id_updates, hot_keys(mapping, "new_id")
    )


def map_to_current_ids(links: DataFrame, current_ids: DataFrame) -> DataFrame:
    """Map each linked, non-current `id` to `stand_in`, the smallest current id in its component.

    `current_ids` has one column of unique ids. Components with no current id are omitted.
    """
    current = current_ids.toDF("id").withColumn("stand_in", F.col("id"))
    members = stage(connected_components(links).join(current, "id", "left"))
    min_current_ids = (
        members.dropna().groupBy("new_id").agg(F.min("stand_in").alias("stand_in"))
    )
    retired_ids = members.filter(F.isnull("stand_in")).drop("stand_in")
    return lookup_join(retired_ids, min_current_ids, "new_id", "inner").select(
        "id", "stand_in"
    )


def match_on_values(id_values: DataFrame) -> DataFrame:
    """Map the ids of a two-column `(id, value)` table, merging ids that share a non-null value.

    Each id is linked only to the smallest id with the same value, so a value shared by k ids
    produces k links rather than one per pair.
    """
    id_values = stage(id_values.toDF("id", "value"))
    non_null = id_values.dropna()
    id_bounds = non_null.groupBy("value").agg(
        F.min("id").alias("id2"), F.max("id").alias("largest")
    )
    shared = id_bounds.filter(F.col("id2") < F.col("largest"))
    links = stage(
        lookup_join(non_null, shared, "value", "inner").select(
            F.col("id").alias("id1"), "id2"
        )
    )
    return build_id_mapping(links, id_values.select("id"))
