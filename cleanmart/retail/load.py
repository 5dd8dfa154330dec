"""Full load of the raw tables, quarantines, data quality log and star schema."""

from collections.abc import Mapping, Sequence
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cleanmart.functions.dates import time_literal
from cleanmart.operators.frames import small_frame, union_all
from cleanmart.operators.numbering import with_ranges
from cleanmart.quality import Quarantine, TooManyRejects, Verdicts
from cleanmart.retail.rules import SOURCES
from cleanmart.retail.shop import Parents, Shop, filter_child_tables
from cleanmart.retail.warehouse import DIMENSION_BY_SOURCE, SCHEMAS, Warehouse
from cleanmart.runtime.parallel import Submit, in_background, map_concurrently
from cleanmart.runtime.session import counting_session
from cleanmart.sources.store import Store

RAW_TABLES = [f"raw_{source}" for source in SOURCES]
QUARANTINES = [f"{source}_quarantine" for source in SOURCES]
LOADED_TABLES = [*RAW_TABLES, *QUARANTINES, *SCHEMAS]

# Maps each data quality log table to the report that populates it.
QUALITY_LOG = {
    "quality_summary": Verdicts.summary,
    "distinct_failures": Verdicts.distinct_failures,
    "column_report": Verdicts.column_report,
}


def quarantine_for(store: Store, verdicts: Verdicts, prefix: str = "") -> Quarantine:
    """Return the `<prefix><source>_quarantine` table for the validated source."""
    table = store.table(f"{prefix}{verdicts.rules.source}_quarantine")
    return Quarantine(table, verdicts.rows.select(*verdicts.delivered_columns()).schema)


def write_metrics(
    store: Store, name: str, metrics_df: DataFrame, run_time: datetime
) -> DataFrame:
    """Write the metrics with a `run_time` column and return the stored rows without it."""
    timestamped_df = metrics_df.withColumn("run_time", time_literal(run_time))
    return store.table(name).replace(timestamped_df).drop("run_time")


def count_rows(store: Store, names: Sequence[str]) -> DataFrame:
    """Return a `(table_name, row_count)` snapshot of stored tables, unaffected by later writes."""
    counting_store = Store(counting_session(store.spark), store.path)
    return row_counts(
        store.spark, {name: counting_store.table(name).read() for name in names}
    )


def row_counts(spark: SparkSession, tables: Mapping[str, DataFrame]) -> DataFrame:
    """Count each table separately, so a `counting_session` only has to read the file footers."""
    count_dfs = (
        df.agg(F.lit(name).alias("table_name"), F.count("*").alias("n"))
        for name, df in tables.items()
    )
    zeros_df = small_frame(
        spark, "table_name string, n int", ((name, 0) for name in tables)
    )
    return (
        union_all([zeros_df, *count_dfs])
        .groupBy("table_name")
        .agg(F.sum("n").alias("row_count"))
    )


class RetailLoad:
    """A full load that validates each source once and derives all outputs from the results.

    Every table is overwritten using only the input, so an interrupted load can simply be rerun.
    The load fails if less than `min_clean_pct` percent of a source's rows are valid. With a
    threshold above 0, it also fails if a source is empty but its raw table already has rows.
    """

    def __init__(self, shop: Shop, store: Store, min_clean_pct: float = 0.0):
        self.shop = shop
        self.store = store
        self.min_clean_pct = min_clean_pct
        self.verdicts: dict[str, Verdicts] = {}

    def run(self) -> DataFrame:
        """Load all five sources through to the star schema and return each table's row count."""
        spark = self.shop.spark
        warehouse = Warehouse(self.store)
        with self.store.publishing_together(), in_background(spark) as submit:
            load_source = partial(self._admit_for_numbering, submit=submit)
            submit(partial(self.shop.prepare, "orders", "events", "payments"))
            dimension_keys = warehouse.load_dimensions(load_source, self.shop.run_time)
            accepted_tables = filter_child_tables(spark, load_source, dimension_keys)
            for name in QUALITY_LOG:
                submit(partial(self._write_quality_log, name))
            warehouse.load_facts(accepted_tables)
        return count_rows(self.store, LOADED_TABLES)

    def cascade(self) -> None:
        """Write the raw tables and quarantines, parents first, without building the warehouse."""
        spark = self.shop.spark
        with self.store.publishing_together(), in_background(spark) as submit:
            load_source = partial(self._admit, submit=submit)
            submit(partial(self.shop.prepare, "orders", "events", "payments"))

            def load_and_get_ids(source: str) -> DataFrame:
                return load_source(source, {}).select(self.shop.rules[source].key)

            accepted_ids = map_concurrently(
                spark, load_and_get_ids, DIMENSION_BY_SOURCE
            )
            filter_child_tables(
                spark, load_source, dict(zip(DIMENSION_BY_SOURCE, accepted_ids))
            )

    def _admit(self, source: str, parents: Parents, submit: Submit) -> DataFrame:
        """Validate a source, submit async raw and quarantine writes, and return accepted rows."""
        unstaged_verdicts = self.shop.final_verdicts(source, parents, all_columns=True)
        verdicts = self.verdicts[source] = unstaged_verdicts.staged(with_totals=True)
        verdicts.require(self.min_clean_pct)
        target = self.store.table(f"raw_{source}")
        is_missing = self.min_clean_pct > 0 and verdicts.rows.isEmpty()
        if is_missing and target.exists() and not target.read().isEmpty():
            raise TooManyRejects(
                f"No {source} were delivered to replace the stored ones"
            )

        def write_raw_table() -> None:
            target.replace(
                verdicts.accepted().select(*verdicts.rules.names, *verdicts.extra)
            )
            target.register_view()

        submit(write_raw_table)
        submit(partial(quarantine_for(self.store, verdicts).replace, verdicts))
        return verdicts.accepted()

    def _admit_for_numbering(
        self, source: str, parents: Parents, submit: Submit
    ) -> DataFrame:
        """Run `_admit` and split the accepted rows into key ranges using the staged row count."""
        accepted_df = self._admit(source, parents, submit)
        verdicts = self.verdicts[source]
        return with_ranges(
            accepted_df, verdicts.rules.key, verdicts.totals["n_accepted"]
        )

    def _write_quality_log(self, name: str) -> None:
        metrics_df = union_all(map(QUALITY_LOG[name], self.verdicts.values()))
        write_metrics(self.store, name, metrics_df, self.shop.run_time)
