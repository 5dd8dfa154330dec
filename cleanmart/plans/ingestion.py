"""Read and validate source files.

The readers take a `landing` directory, where a file's subdirectory or name identifies its feed. If
it is omitted, they first restore it from `source_files`, the archive table with one source file per
row. They return one row per record, with its `file_path`; IDs are typed and all other columns are
raw strings. A malformed file produces no rows and does not fail the job.
"""

from pyspark.sql import DataFrame, SparkSession

from cleanmart.retail.feeds import FEEDS, load_source_files, open_landing
from cleanmart.sources.feeds import check_files
from cleanmart.sources.inputs import Inputs


def read_customer_csv(
    spark: SparkSession, data: Inputs, landing: str | None = None
) -> DataFrame:
    """Read customer CSV files, matching columns by each file's own header.

    Files are UTF-8. Quoted fields may contain commas and line breaks. Extra columns are dropped,
    and missing columns and empty fields are null.
    """
    return _read_feed(spark, data, landing, "customers")


def read_payment_delimited(
    spark: SparkSession, data: Inputs, landing: str | None = None
) -> DataFrame:
    """Read `^`-delimited payment files.

    Parsing rules match the customer files, except that a comma is an ordinary character.
    """
    return _read_feed(spark, data, landing, "payments")


def read_order_json(
    spark: SparkSession, data: Inputs, landing: str | None = None
) -> DataFrame:
    """Read order files, each containing a single JSON array of objects.

    A field may be a string in one record and a number in the next; numbers keep their original
    digits. A truncated file produces no rows, even if it contains some complete records.
    """
    return _read_feed(spark, data, landing, "orders")


def read_event_xml(
    spark: SparkSession, data: Inputs, landing: str | None = None
) -> DataFrame:
    """Read event files, each containing a single XML document of `event` elements.

    Only direct children of the root are read as records. `event_id` remains a string because
    validation needs its raw format. A document that is not well-formed produces no rows.
    """
    return _read_feed(spark, data, landing, "events")


def read_product_workbooks(
    spark: SparkSession, data: Inputs, landing: str | None = None
) -> DataFrame:
    """Read the first sheet of every product workbook.

    The first row is the header, and empty rows are skipped. Numbers keep their stored digits, and
    booleans become `true` or `false`.
    """
    return _read_feed(spark, data, landing, "products")


def check_source_files(
    spark: SparkSession, data: Inputs, landing: str | None = None
) -> DataFrame:
    """Classify each source file as valid, empty, malformed or missing columns.

    Only valid files are loaded, so this previews which files ingestion will skip.
    `missing` lists each file's missing columns.
    """
    return check_files(load_source_files(spark, data, landing), list(FEEDS.values()))


def _read_feed(
    spark: SparkSession, data: Inputs, landing: str | None, feed: str
) -> DataFrame:
    return FEEDS[feed].read(open_landing(spark, data, landing, [feed]).files())
