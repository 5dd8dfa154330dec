"""Preview the results of type conversion and normalisation on raw values."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cleanmart.functions import contacts
from cleanmart.functions.parsing import detect_timestamp_format, to_time_in_any_notation
from cleanmart.quality.validation import null_placeholders
from cleanmart.retail.shop import Shop
from cleanmart.sources.inputs import Inputs, read_input


def coerce_types(spark: SparkSession, data: Inputs) -> DataFrame:
    """Parse each order's quantity, price and timestamp, and count the parse failures.

    Placeholders such as `N/A` are treated as missing values, not parse failures.
    """
    shop = Shop(spark, data)
    orders = null_placeholders(shop.delivered("orders"))
    columns = ["quantity", "unit_price", "order_timestamp"]
    n_non_null = sum(F.isnotnull(name).cast("int") for name in columns)
    parsed_cols = (
        shop.rules["orders"].field(name).read(orders).alias(name) for name in columns
    )
    converted = orders.select("order_id", *parsed_cols, n_non_null.alias("n_delivered"))
    return converted.select(
        "order_id", *columns, (F.col("n_delivered") - n_non_null).alias("n_unreadable")
    )


def parse_timestamps(spark: SparkSession, data: Inputs) -> DataFrame:
    """Parse each distinct event timestamp in ISO, dot-separated or slash-separated format.

    Unparseable values become null. Validation accepts only ISO timestamps, so the other formats
    show how many rows could be recovered. Dot-separated dates are day-first, and slash-separated
    dates are month-first.
    """
    raw = F.col("raw_text")
    counts = _count_distinct_values(
        read_input(spark, data, "shop_events"), "event_timestamp", "raw_text"
    )
    parsed = counts.withColumn("parsed", to_time_in_any_notation(raw))
    timestamp_format = F.when(F.isnotnull("parsed"), detect_timestamp_format(raw))
    return parsed.select(raw, "n_rows", timestamp_format.alias("notation"), "parsed")


def normalize_names(spark: SparkSession, data: Inputs) -> DataFrame:
    """Strip honorifics and normalise whitespace and casing for each distinct customer name.

    Placeholders such as `UNKNOWN` become null. `n_rows` is the row count for each raw value.
    """
    return _normalize(spark, data, "full_name", "raw_name", contacts.normalize_name)


def normalize_cities(spark: SparkSession, data: Inputs) -> DataFrame:
    """Strip prefixes and annotations from each distinct customer city and resolve aliases.

    For example, `г. мск (центр)` becomes `Москва`. Names that merely start with the same letters
    as a prefix are not truncated.
    """
    return _normalize(spark, data, "city", "raw_city", contacts.normalize_city)


def normalize_emails(spark: SparkSession, data: Inputs) -> DataFrame:
    """Lowercase each distinct customer email. Malformed addresses become null."""
    return _normalize(spark, data, "email", "raw_email", contacts.normalize_email)


def normalize_phones(spark: SparkSession, data: Inputs) -> DataFrame:
    """Convert each distinct customer phone number to international format, or null if invalid.

    Numbers without a country code are assumed to be Russian. Non-Russian numbers are kept here,
    although validation rejects them.
    """
    return _normalize(spark, data, "phone", "raw_phone", contacts.normalize_phone)


def _normalize(
    spark: SparkSession,
    data: Inputs,
    column: str,
    raw: str,
    normalize: Callable[[Column], Column],
) -> DataFrame:
    counts = _count_distinct_values(
        read_input(spark, data, "shop_customers"), column, raw
    )
    return counts.withColumn(column, normalize(F.col(raw)))


def _count_distinct_values(rows: DataFrame, column: str, raw: str) -> DataFrame:
    grouped = rows.dropna(subset=column).groupBy(F.col(column).alias(raw))
    return grouped.agg(F.count("*").alias("n_rows"))
