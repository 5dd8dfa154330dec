"""Validation rules and foreign key relationships for the five retail sources."""

from datetime import datetime, timedelta

from pyspark.sql import functions as F

from cleanmart.functions.contacts import (
    normalize_city,
    normalize_email,
    normalize_name,
    normalize_phone,
)
from cleanmart.functions.parsing import to_time_in_any_notation
from cleanmart.functions.text import SPACE, trim
from cleanmart.quality import (
    Field,
    TableRules,
    in_range,
    matching,
    min_length,
    not_matching,
    one_of,
)

SOURCES = ("customers", "products", "orders", "payments", "events")

# The parent tables of each source, in the order their foreign keys are checked.
PARENTS = {
    "customers": (),
    "products": (),
    "orders": ("customers", "products"),
    "payments": ("orders",),
    "events": ("customers", "products"),
}

# For reproducibility, jobs never read the system clock. A single run time sets the upper bound for
# record timestamps and serves as the load timestamp. This default applies when a Python caller
# omits it; the CLI passes the current time.
DEFAULT_RUN_TIME = datetime(2027, 1, 1)

# Allowed values for categorical columns.
CATEGORIES = (
    "Electronics",
    "Clothing",
    "Home",
    "Books",
    "Sports",
    "Toys",
    "Food",
    "Beauty",
    "Other",
)
CURRENCIES = ("USD", "EUR", "RUB", "GBP", "CNY")
PAYMENT_CURRENCIES = (*CURRENCIES, "KZT")
ORDER_STATUSES = (
    "pending",
    "processing",
    "completed",
    "cancelled",
    "refunded",
    "shipped",
)
PAYMENT_METHODS = (
    "card",
    "paypal",
    "bank_transfer",
    "crypto",
    "apple_pay",
    "google_pay",
)
EVENT_TYPES = ("view", "login", "purchase", "click", "add_to_cart", "logout", "search")

# Regex patterns for a normalized domestic phone number and an all-uppercase product name.
DOMESTIC_PHONE = r"\+7[0-9]{10}"
ALL_CAPITALS = f"[A-ZА-ЯЁ{SPACE}]{{4,}}"

# Repairs for orders that were rejected only because of formatting.
ORDER_REPAIRS = {
    "unit_price": lambda price: F.translate(price, ",", "."),
    "currency": lambda currency: F.upper(trim(currency)),
    "order_timestamp": to_time_in_any_notation,
    "status": lambda status: F.lower(trim(status)),
}


def shop_rules(run_time: datetime = DEFAULT_RUN_TIME) -> dict[str, TableRules]:
    """Return the validation rules for each source, using its first field as the primary key."""
    positive = [in_range(at_least=1)]
    tomorrow = run_time + timedelta(days=1)
    next_year = run_time + timedelta(days=365)
    order_time_range = in_range(at_least=datetime(2020, 1, 1), at_most=tomorrow)
    payment_time_range = in_range(at_least=datetime(2010, 1, 1), at_most=next_year)
    phone_check = matching(DOMESTIC_PHONE)
    schemas = {
        "customers": [
            Field("customer_id", "bigint"),
            Field("full_name", "string", [min_length(3)], normalize=normalize_name),
            Field("email", "string", required=False, normalize=normalize_email),
            Field(
                "phone",
                "string",
                [phone_check],
                required=False,
                normalize=normalize_phone,
            ),
            Field(
                "city",
                "string",
                [min_length(2)],
                required=False,
                normalize=normalize_city,
            ),
            Field("created_at", "timestamp_ntz", required=False, lenient=True),
        ],
        "products": [
            Field("product_id", "bigint", positive),
            Field(
                "product_name",
                "string",
                [min_length(2, trimmed=True), not_matching(ALL_CAPITALS)],
            ),
            Field("category", "string", [one_of(CATEGORIES)]),
            Field("price", "double", [in_range(above=0, at_most=10_000_000)]),
            Field("currency", "string", [one_of(CURRENCIES)]),
            Field("is_active", "boolean"),
        ],
        "orders": [
            Field("order_id", "bigint", positive),
            Field("customer_id", "bigint", positive),
            Field("product_id", "bigint", positive),
            Field("quantity", "bigint", positive),
            Field("unit_price", "double", [in_range(at_least=0, at_most=1_000_000)]),
            Field("currency", "string", [one_of(CURRENCIES)]),
            Field("order_timestamp", "timestamp_ntz", [order_time_range]),
            Field("status", "string", [one_of(ORDER_STATUSES)]),
        ],
        "payments": [
            Field("payment_id", "bigint", positive),
            Field("order_id", "bigint", positive),
            Field("payment_method", "string", [one_of(PAYMENT_METHODS)]),
            Field("amount", "double", [in_range(above=0, at_most=50_000_000)]),
            Field("currency", "string", [one_of(PAYMENT_CURRENCIES)]),
            Field("payment_timestamp", "timestamp_ntz", [payment_time_range]),
        ],
        "events": [
            Field("event_id", "bigint", positive),
            Field("customer_id", "bigint", positive),
            Field("event_type", "string", [one_of(EVENT_TYPES)]),
            Field("event_timestamp", "timestamp_ntz", [in_range(at_most=tomorrow)]),
            Field("product_id", "bigint", positive, required=False),
        ],
    }
    return {
        source: TableRules(source, fields[0].name, fields)
        for source, fields in schemas.items()
    }
