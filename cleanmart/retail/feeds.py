"""File formats and input locations for the retail source feeds."""

from collections.abc import Mapping, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cleanmart.operators.frames import union_all
from cleanmart.operators.skew import hot_keys, lookup_join
from cleanmart.quality import Verdicts
from cleanmart.quality.integrity import ORPHANED_BY
from cleanmart.quality.validation import FAILED_CHECKS
from cleanmart.retail.rules import shop_rules
from cleanmart.runtime.parallel import map_concurrently
from cleanmart.sources.feeds import Decoder, Feed, check_files
from cleanmart.sources.formats import (
    delimited_records,
    json_records,
    workbook_records,
    xml_records,
)
from cleanmart.sources.inputs import Inputs, read_input
from cleanmart.sources.landing import LandingFolder

# These IDs are cast on read. Other columns stay strings so that invalid values can be quarantined.
NUMERIC_IDS = ("customer_id", "product_id", "order_id", "payment_id")


def _build_feed(source: str, decoder: Decoder) -> Feed:
    columns = shop_rules()[source].names
    return Feed(
        source,
        {c: "bigint" if c in NUMERIC_IDS else "string" for c in columns},
        decoder,
    )


FEEDS = {
    feed.name: feed
    for feed in (
        _build_feed("customers", delimited_records),
        _build_feed("products", workbook_records),
        _build_feed("orders", json_records),
        _build_feed("payments", partial(delimited_records, separator="^")),
        _build_feed("events", partial(xml_records, row_tag="event")),
    )
}


class Delivery:
    """A batch of files, parsed once into records from valid files and a `report` on all files."""

    def __init__(self, files_df: DataFrame):
        loaded = map_concurrently(
            files_df.sparkSession, lambda feed: feed.load(files_df), FEEDS.values()
        )
        unknown_feeds_df = check_files(files_df.filter(~F.col("feed").isin(*FEEDS)), [])
        self.report = union_all(
            [*(report_df for _, report_df in loaded), unknown_feeds_df]
        )
        self._records = {
            source: records_df for source, (records_df, _) in zip(FEEDS, loaded)
        }

    def shop_tables(self) -> Inputs:
        return {
            f"shop_{source}": df.drop("file_path")
            for source, df in self._records.items()
        }

    def set_aside(self) -> DataFrame:
        return self.report.filter(F.col("status") != "ok")

    def fates(self, verdicts: Mapping[str, Verdicts]) -> DataFrame:
        """Return the loaded, rejected and orphaned record counts for each file.

        Valid rows have unique keys, so the key alone is enough to look up a record's outcome.
        """

        def count_outcomes(source: str) -> DataFrame:
            records_df = self._records[source]
            rules = verdicts[source].rules
            key = rules.read_key(records_df)
            key_counts_df = records_df.groupBy(
                "file_path", key.alias(rules.key)
            ).count()
            valid_df = verdicts[source].rows.filter(F.isnull(FAILED_CHECKS))
            outcome = (
                F.when(F.isnull(ORPHANED_BY), "n_loaded")
                .otherwise("n_orphaned")
                .alias("fate")
            )
            lookup_df = valid_df.select(rules.key, outcome)
            skewed_keys = hot_keys(records_df, key)
            joined_df = lookup_join(
                key_counts_df, lookup_df, rules.key, hot=skewed_keys
            )
            return joined_df.drop(rules.key).fillna({"fate": "n_rejected"})

        count_cols = ["n_loaded", "n_rejected", "n_orphaned"]
        outcomes_df = union_all(
            map_concurrently(self.report.sparkSession, count_outcomes, FEEDS)
        )
        counts_df = (
            outcomes_df.groupBy("file_path").pivot("fate", count_cols).sum("count")
        )
        known_feed = F.when(F.col("feed").isin(*FEEDS), F.col("feed")).alias("feed")
        files_df = self.report.select("file_path", known_feed, "status", "n_records")
        return files_df.join(counts_df, "file_path", "left").fillna(0, count_cols)


def open_landing(
    spark: SparkSession, inputs: Inputs, landing: str | None, feeds: Sequence[str] = ()
) -> LandingFolder:
    """Open the given landing folder, or restore archived `feeds` (all by default) to a new one."""
    if landing:
        return LandingFolder(spark, landing)
    archive_df = read_input(spark, inputs, "source_files")
    return LandingFolder.restore(
        archive_df.filter(F.col("feed").isin(*feeds)) if feeds else archive_df
    )


def load_source_files(
    spark: SparkSession, inputs: Inputs, landing: str | None
) -> DataFrame:
    """Read source files from the landing folder if one is given, otherwise from the archive."""
    if landing:
        return LandingFolder(spark, landing).files()
    return read_input(spark, inputs, "source_files")
