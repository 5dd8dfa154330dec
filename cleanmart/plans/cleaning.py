"""Validate the shop's sources, and manage and reprocess their quarantine tables.

Each `clean_<source>` job overwrites three tables: `clean_<source>`, the CSV `<source>_quarantine`
with original values and failed checks, and the metrics in `<source>_quality`. It returns the clean
table. The rules are in `cleanmart.retail.rules`.

In a load's output, `<source>_quarantine` is the complement of `raw_<source>`. Jobs that don't
overwrite both leave it unchanged, and write their rejected rows to `checked_<source>_quarantine`.
"""

from collections.abc import Mapping, Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cleanmart.operators.frames import aggregate_to_rows, empty_frame, union_all
from cleanmart.operators.merging import find_new_rows
from cleanmart.operators.profiling import profile_columns
from cleanmart.quality import Check, Quarantine, Verdicts, validate
from cleanmart.quality.integrity import ORPHANED_BY
from cleanmart.quality.rules import failure_label
from cleanmart.quality.validation import FAILED_CHECKS, failure_list, has_failed
from cleanmart.retail.feeds import FEEDS
from cleanmart.retail.increment import IncrementalLoad
from cleanmart.retail.load import RetailLoad, quarantine_for, write_metrics
from cleanmart.retail.rules import DEFAULT_RUN_TIME, ORDER_REPAIRS, PARENTS
from cleanmart.retail.shop import Shop
from cleanmart.runtime.parallel import run_concurrently
from cleanmart.runtime.scratch import stage, temporary_stages
from cleanmart.sources.inputs import Inputs
from cleanmart.sources.store import Store

# Checks that flag likely manually entered or test orders.
PLAUSIBILITY_CHECKS = {
    "quantity": [Check("quantity_at_most_50", lambda quantity: quantity <= 50)],
    "unit_price": [Check("price_not_zero", lambda price: price != 0)],
    "order_timestamp": [
        Check("has_time_of_day", lambda ts: ts != F.to_date(ts).cast("timestamp_ntz"))
    ],
}


def clean_customers(
    spark: SparkSession,
    data: Inputs,
    output: str | None = None,
    run_time: datetime = DEFAULT_RUN_TIME,
) -> DataFrame:
    """Normalise and validate customers, setting invalid emails and phone numbers to null.

    Rows with an invalid name, a foreign phone number or a city shorter than two letters are
    rejected. Deduplication runs before normalisation, so two spellings of the same customer count
    as conflicting versions.
    """
    return _clean_source(Shop(spark, data, run_time), "customers", Store(spark, output))


def clean_products(
    spark: SparkSession,
    data: Inputs,
    output: str | None = None,
    run_time: datetime = DEFAULT_RUN_TIME,
) -> DataFrame:
    """Cast and validate the product catalogue.

    A product needs a positive price, a known category and currency, and a name that is not a single
    letter or all uppercase. Names are left unchanged.
    """
    return _clean_source(Shop(spark, data, run_time), "products", Store(spark, output))


def clean_orders(
    spark: SparkSession,
    data: Inputs,
    output: str | None = None,
    run_time: datetime = DEFAULT_RUN_TIME,
) -> DataFrame:
    """Cast and validate orders, without checking the customer and product foreign keys.

    An order must have no nulls, a known currency and status, and a timestamp between the start of
    2020 and one day after `run_time`.
    """
    return _clean_source(Shop(spark, data, run_time), "orders", Store(spark, output))


def clean_payments(
    spark: SparkSession,
    data: Inputs,
    output: str | None = None,
    run_time: datetime = DEFAULT_RUN_TIME,
) -> DataFrame:
    """Cast and validate payments, without checking the order foreign key.

    A payment needs a known method and currency, a positive amount, and a timestamp between the
    start of 2010 and one year after `run_time`.
    """
    return _clean_source(Shop(spark, data, run_time), "payments", Store(spark, output))


def clean_events(
    spark: SparkSession,
    data: Inputs,
    output: str | None = None,
    run_time: datetime = DEFAULT_RUN_TIME,
) -> DataFrame:
    """Cast and validate site events. Rows with the same id in different formats are all rejected.

    An event needs a customer, a known type and a timestamp at most one day after `run_time`. The
    product is nullable, since logins and searches have none.
    """
    return _clean_source(Shop(spark, data, run_time), "events", Store(spark, output))


def fk_cascade(
    spark: SparkSession,
    data: Inputs,
    output: str | None = None,
    run_time: datetime = DEFAULT_RUN_TIME,
) -> DataFrame:
    """Quarantine the clean orders, events and payments whose parent is missing or rejected.

    Rejections cascade from customers to orders, and from orders to payments. The remaining rows
    overwrite the `raw_<source>` tables. Returns one row per removed record, with the first foreign
    key it violates and the number of records removed for that key.
    """
    load = RetailLoad(Shop(spark, data, run_time), Store(spark, output))
    load.cascade()
    orphan_dfs = []
    for source, validation in load.verdicts.items():
        fk_columns = [fk.column for fk in validation.foreign_keys]
        if fk_columns:
            missing_ids = (
                F.when(F.col(ORPHANED_BY) == name, F.col(name)) for name in fk_columns
            )
            orphan_dfs.append(
                validation.orphans().select(
                    F.lit(source).alias("source"),
                    F.col(validation.rules.key).alias("record_id"),
                    F.col(ORPHANED_BY).alias("fk_column"),
                    F.coalesce(*missing_ids).alias("missing_id"),
                    "n_records",
                )
            )
    return union_all(orphan_dfs)


@temporary_stages()
def append_quarantine(
    spark: SparkSession,
    data: Inputs,
    output: str | None = None,
    run_time: datetime = DEFAULT_RUN_TIME,
) -> DataFrame:
    """Write rejected orders to quarantine, then append orphaned orders with a rejection reason."""
    shop = Shop(spark, data, run_time)
    shop.prepare("orders", *PARENTS["orders"])
    parent_ids = {name: shop.surviving_ids(name) for name in PARENTS["orders"]}
    validation = shop.final_verdicts("orders", parent_ids).refused().staged()
    quarantine = _get_job_quarantine(Store(spark, output), validation)
    quarantine.write(validation.rejected())
    quarantine.add_orphans(validation)
    return quarantine.read().drop(FAILED_CHECKS)


def replay_quarantine(
    spark: SparkSession,
    data: Inputs,
    output: str | None = None,
    run_time: datetime = DEFAULT_RUN_TIME,
) -> DataFrame:
    """Recover and return the quarantined orders that had only formatting errors.

    Repairs local date formats, decimal commas, and the case and padding of codes. Reads
    `orders_quarantine` from `output`, running `clean_orders` first only if it does not exist.

    In a load's output, recovered orders are added to `raw_orders` and `fact_orders`, and their
    orphaned payments are recovered too. Orders with a missing parent stay quarantined as orphans.
    """
    shop = Shop(spark, data, run_time)
    store = Store(spark, output)
    clean, quarantine, raw = map(
        store.table, ["clean_orders", "orders_quarantine", "raw_orders"]
    )
    if not raw.exists():
        if not quarantine.exists():
            _clean_source(shop, "orders", store)
        if not clean.exists():
            clean.replace(shop.clean("orders"))
        return Quarantine.stored(quarantine).replay(
            shop.rules["orders"], ORDER_REPAIRS, clean
        )

    validation = Quarantine.stored(quarantine).judge_repairs(
        shop.rules["orders"], ORDER_REPAIRS
    )
    recovered = validation.accepted()
    if clean.exists():
        clean.append(find_new_rows(clean.read(), recovered, "order_id"))
    empty_inputs = {
        f"shop_{name}": empty_frame(spark, feed.schema) for name, feed in FEEDS.items()
    }
    with temporary_stages():
        IncrementalLoad(
            Shop(spark, empty_inputs, run_time), store, {"orders": ORDER_REPAIRS}
        ).run()
    return recovered


def triage_quarantine(
    spark: SparkSession,
    data: Inputs,
    output: str | None = None,
    run_time: datetime = DEFAULT_RUN_TIME,
) -> DataFrame:
    """List rejected payments, excluding known issues: a null method or an `error_amount` value.

    A profile of all rejected payments is written to `payments_quarantine_profile`.
    """
    validation = Shop(spark, data, run_time).verdicts("payments")
    rejected = stage(validation.rejected().drop(FAILED_CHECKS))
    profile = profile_columns(rejected)
    write_metrics(
        Store(spark, output), "payments_quarantine_profile", profile, run_time
    )
    is_known_issue = F.isnull("payment_method") | F.col("amount").eqNullSafe(
        "error_amount"
    )
    return rejected.filter(~is_known_issue)


def custom_checks(
    spark: SparkSession,
    data: Inputs,
    output: str | None = None,
    run_time: datetime = DEFAULT_RUN_TIME,
    checks: Mapping[str, Sequence[Check]] = PLAUSIBILITY_CHECKS,
) -> DataFrame:
    """Validate orders with additional caller-supplied checks, and report the impact of each.

    All rejected rows go to `orders_quarantine`. Per check, `n_failed` counts the failing rows and
    `n_newly_rejected` counts those among them that pass the standard rules.
    """
    shop = Shop(spark, data, run_time)
    rules = shop.rules["orders"].with_checks(checks)
    validation = validate(shop.delivered("orders"), rules)
    quarantine = _get_job_quarantine(Store(spark, output), validation)
    quarantine.replace(validation)

    extra_checks = [
        (column, check.name) for column in checks for check in checks[column]
    ]
    extra_labels = F.lit([failure_label(column, name) for column, name in extra_checks])
    otherwise_valid = F.size(F.array_except(failure_list(), extra_labels)) == 0
    check_metrics = (
        F.struct(
            F.lit(name).alias("check_name"),
            F.lit(column).alias("column_name"),
            F.count_if(has_failed(column, name)).alias("n_failed"),
            F.count_if(has_failed(column, name) & otherwise_valid).alias(
                "n_newly_rejected"
            ),
        )
        for column, name in extra_checks
    )
    return aggregate_to_rows(quarantine.read(), check_metrics)


def _get_job_quarantine(store: Store, validation: Verdicts) -> Quarantine:
    has_raw_table = store.table(f"raw_{validation.rules.source}").exists()
    return quarantine_for(store, validation, "checked_" if has_raw_table else "")


@temporary_stages()
def _clean_source(shop: Shop, source: str, store: Store) -> DataFrame:
    validation = shop.verdicts(source).staged()
    clean_df, *_ = run_concurrently(
        shop.spark,
        lambda: store.table(f"clean_{source}").replace(validation.accepted()),
        lambda: _get_job_quarantine(store, validation).replace(validation),
        lambda: write_metrics(
            store, f"{source}_quality", validation.summary(), shop.run_time
        ),
    )
    return clean_df
