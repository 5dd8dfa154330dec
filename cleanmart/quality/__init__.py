"""Define data quality rules, validate tables against them, and quarantine invalid rows."""

from cleanmart.quality.integrity import ForeignKey, drop_orphans, missing_parents
from cleanmart.quality.quarantine import Quarantine
from cleanmart.quality.rules import (
    Check,
    Field,
    TableRules,
    in_range,
    matching,
    min_length,
    not_matching,
    one_of,
)
from cleanmart.quality.validation import (
    TooManyRejects,
    Verdicts,
    validate,
    validate_each,
)

__all__ = [
    "Check",
    "Field",
    "ForeignKey",
    "Quarantine",
    "TableRules",
    "TooManyRejects",
    "Verdicts",
    "drop_orphans",
    "in_range",
    "matching",
    "min_length",
    "missing_parents",
    "not_matching",
    "one_of",
    "validate",
    "validate_each",
]
