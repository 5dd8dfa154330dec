"""Incrementally load new batches and reprocessed rejects and orphans after a full load."""

from collections.abc import Mapping
from dataclasses import replace
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cleanmart.operators.frames import union_all
from cleanmart.operators.merging import find_new_rows
from cleanmart.quality import Quarantine, Verdicts
from cleanmart.quality.quarantine import Repairs
from cleanmart.retail.load import RAW_TABLES, count_rows
from cleanmart.retail.rules import PARENTS, SOURCES
from cleanmart.retail.shop import Parents, Shop
from cleanmart.retail.warehouse import DIMENSION_BY_SOURCE, SCHEMAS, Warehouse
from cleanmart.runtime.parallel import map_concurrently
from cleanmart.runtime.scratch import COMPACT_PARQUET, stage
from cleanmart.sources.store import Store

INCREMENTAL_TABLES = [*RAW_TABLES, *SCHEMAS]

# Flags the candidate rows that are retried from the full load's quarantine.
_RETRIED = "_retried"


def has_full_load(store: Store) -> bool:
    return all(store.table(name).exists() for name in INCREMENTAL_TABLES)


def incremental_quarantine(
    store: Store, source: str, batch_df: DataFrame
) -> Quarantine:
    """Return `new_<source>_quarantine`, which holds the rows that failed an incremental load."""
    return Quarantine(store.table(f"new_{source}_quarantine"), batch_df.schema)


class IncrementalLoad:
    """Append one batch to the tables of a full load and retry all quarantined orphans.

    If a source has `repairs`, its rejected rows from the full load are also repaired and retried.
    A row stays in its original quarantine until it is released.

    Existing rows and keys never change, and only IDs and keys are read from the target tables.
    Only new IDs are appended, so the load is idempotent and can be rerun after an interruption.
    """

    def __init__(
        self, delivery: Shop, store: Store, repairs: Mapping[str, Repairs] | None = None
    ):
        self.store = store
        self.delivery = delivery
        self.repairs = repairs or {}
        self.verdicts: dict[str, Verdicts] = {}
        candidate_dfs = map_concurrently(store.spark, self._offered, SOURCES)
        tables = {f"shop_{source}": df for source, df in zip(SOURCES, candidate_dfs)}
        self.shop = Shop(store.spark, tables, delivery.run_time)

    def run(self) -> DataFrame:
        """Load the batch and return each table's final `row_count` and `n_added`.

        If the store has no star schema, only the raw tables are loaded.
        """
        spark = self.store.spark
        warehouse = Warehouse(self.store)
        tables = INCREMENTAL_TABLES if warehouse.exists() else RAW_TABLES
        before_df = count_rows(self.store, tables).toDF("table_name", "n_before")
        with self.store.publishing_together():
            if warehouse.exists():
                keys = warehouse.load_dimensions(
                    self._admit, self.shop.run_time, extend=True
                )
            else:
                map_concurrently(
                    spark, partial(self._admit, parents={}), DIMENSION_BY_SOURCE
                )
                keys = {
                    source: self._stored_ids(source) for source in DIMENSION_BY_SOURCE
                }
            load_child_source = partial(self._admit, parents=keys)
            orders, events = map_concurrently(
                spark, load_child_source, ["orders", "events"]
            )
            payments = self._admit("payments", {"orders": self._stored_ids("orders")})
            if warehouse.exists():
                warehouse.extend_facts(
                    {"orders": orders, "events": events, "payments": payments}
                )
            # Update quarantines last, so orphans are only removed after they have been loaded.
            map_concurrently(spark, self._update_quarantines, SOURCES)

        after_df = count_rows(self.store, tables)
        n_added = (F.col("row_count") - F.col("n_before")).alias("n_added")
        return after_df.join(before_df, "table_name").select(
            "table_name", "row_count", n_added
        )

    def _quarantines(self, source: str) -> tuple[Quarantine, Quarantine]:
        """Return the incremental quarantine and the full load quarantine for a source."""
        batch_df = self.delivery.delivered(source)
        table = self.store.table(f"{source}_quarantine")
        full_load = (
            Quarantine.stored(table)
            if table.exists()
            else Quarantine(table, batch_df.schema)
        )
        return incremental_quarantine(self.store, source, batch_df), full_load

    def _offered(self, source: str) -> DataFrame:
        """Union the batch with retryable quarantined rows, unless a newer row has the same key."""
        rules = self.delivery.rules[source]
        df = self.delivery.delivered(source)
        if not PARENTS[source] and source not in self.repairs:
            return df.withColumn(_RETRIED, F.lit(False))
        incremental, full_load = self._quarantines(source)
        df = df.unionByName(incremental.waiting(rules, df))
        retry_df = full_load.waiting(rules, df, self.repairs.get(source))
        flagged_dfs = df.withColumn(_RETRIED, F.lit(False)), retry_df.withColumn(
            _RETRIED, F.lit(True)
        )
        return stage(union_all(flagged_dfs), **COMPACT_PARQUET)

    def _admit(self, source: str, parents: Parents) -> DataFrame:
        """Validate a source, append new rows to its raw table and return all accepted rows."""
        referenced = {
            name: self._mentioned(source, name, df) for name, df in parents.items()
        }
        unstaged_verdicts = self.shop.final_verdicts(
            source, referenced, all_columns=True
        )
        verdicts = self.verdicts[source] = unstaged_verdicts.staged()
        target = self.store.table(f"raw_{source}")
        new_df = find_new_rows(target.read(), verdicts.accepted(), verdicts.rules.key)
        # Align with the target schema, which may have columns that the source files lack.
        target.append(
            union_all([target.read().limit(0), new_df]).select(*target.read().columns)
        )
        target.register_view()
        return verdicts.accepted()

    def _stored_ids(self, source: str) -> DataFrame:
        return (
            self.store.table(f"raw_{source}").read().select(self.shop.rules[source].key)
        )

    def _mentioned(self, source: str, parent: str, parent_df: DataFrame) -> DataFrame:
        """Filter to referenced parent rows to avoid shuffling a large table for a small batch."""
        key = self.shop.rules[parent].key
        return parent_df.join(
            self.shop.delivered(source).select(key).distinct(), key, "semi"
        )

    def _update_quarantines(self, source: str) -> None:
        verdicts = self.verdicts[source]

        def filter_verdicts(quarantine: Quarantine, retried: bool) -> Verdicts:
            extra_cols = [
                name for name in verdicts.extra if name in quarantine.schema.names
            ]
            filtered_df = verdicts.rows.filter(F.col(_RETRIED) == retried)
            return replace(verdicts, rows=filtered_df, extra=extra_cols)

        incremental, full_load = self._quarantines(source)
        incremental.accumulate(filter_verdicts(incremental, retried=False))
        full_load.settle(
            filter_verdicts(full_load, retried=True), source in self.repairs
        )
