"""Trace rows dropped by cascading foreign key checks back to their root cause."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cleanmart.operators.frames import union_all
from cleanmart.quality.integrity import ORPHANED_BY
from cleanmart.quality.validation import FAILED_CHECKS, failure_list
from cleanmart.retail.rules import SOURCES
from cleanmart.retail.shop import Parents, Shop
from cleanmart.runtime.parallel import map_concurrently
from cleanmart.runtime.scratch import stage

MISSING_PARENT_REASON = "never delivered"


def losses_by_root_cause(shop: Shop) -> DataFrame:
    """Return `(source, root_source, reason, n_rows)` for valid rows dropped as orphans.

    `reason` is the first check that the `root_source` row failed, or "never delivered" if missing.
    """
    shop.prepare(*SOURCES)

    def stage_causes(source: str, parents: Parents) -> DataFrame:
        # Rows with a duplicate ID all fail uniqueness first, so distinct() leaves one row per ID.
        return stage(_trace_root_causes(shop, source, parents).distinct())

    names = ["customers", "products"]
    dimensions = dict(
        zip(
            names,
            map_concurrently(shop.spark, lambda name: stage_causes(name, {}), names),
        )
    )
    orders = stage_causes("orders", dimensions)
    child_tables = {
        "orders": orders,
        "events": _trace_root_causes(shop, "events", dimensions),
        "payments": _trace_root_causes(shop, "payments", {"orders": orders}),
    }
    causes_df = union_all(
        df.select(F.lit(source).alias("source"), "cause.*")
        for source, df in child_tables.items()
    )
    cascaded_df = causes_df.filter(F.col("root_source") != F.col("source"))
    return cascaded_df.groupBy(*cascaded_df.columns).agg(F.count("*").alias("n_rows"))


def _trace_root_causes(shop: Shop, source: str, parents: Parents) -> DataFrame:
    """Return each ID in a source with the root `cause` of its removal, or null if accepted.

    `parents` holds tables with the same structure, in the order they are checked.
    """
    renamed_parents = {
        name: df.withColumnRenamed("cause", f"_{name}") for name, df in parents.items()
    }
    causes = [
        F.when(F.isnotnull(FAILED_CHECKS), _cause_struct(source, failure_list()[0]))
    ]
    for name in parents:
        is_orphan = F.col(ORPHANED_BY) == shop.rules[name].key
        causes += [
            F.when(is_orphan, _cause_struct(name, F.lit(MISSING_PARENT_REASON))),
            F.col(f"_{name}"),
        ]

    key = shop.rules[source].key
    results_df = shop.final_verdicts(source, renamed_parents).rows.dropna(subset=key)
    return results_df.select(key, F.coalesce(*causes).alias("cause"))


def _cause_struct(root_source: str, reason: Column) -> Column:
    return F.struct(F.lit(root_source).alias("root_source"), reason.alias("reason"))
