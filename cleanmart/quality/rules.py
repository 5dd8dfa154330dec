"""Table validation rules: column types, named checks and a unique key."""

import operator
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, replace
from datetime import datetime
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cleanmart.functions.dates import time_literal
from cleanmart.functions.parsing import PARSERS, convert
from cleanmart.functions.text import matches, trim

Bound = int | float | datetime | None

# A row's failures are recorded as `column:check;column:check`.
NAME_SEPARATOR = ":"
FAILURE_SEPARATOR = ";"


@dataclass(frozen=True)
class Check:
    """A named predicate on a converted value. Null values are not checked."""

    name: str
    passes: Callable[[Column], Column]

    def __post_init__(self):
        if FAILURE_SEPARATOR in self.name:
            raise ValueError(
                f"A check's name can't contain {FAILURE_SEPARATOR!r}: {self.name}"
            )


@dataclass(frozen=True)
class Field:
    """Rules for one column. Values are normalised, converted to `data_type` and then checked.

    An unparseable value invalidates its row. If the field is `lenient`, it is treated as null instead.
    """

    name: str
    data_type: str
    checks: Sequence[Check] = ()
    required: bool = True
    normalize: Callable[[Column], Column] | None = None
    lenient: bool = False

    def __post_init__(self):
        if self.data_type not in PARSERS:
            raise ValueError(
                f"The type of {self.name} must be one of {', '.join(PARSERS)}"
            )

    def changes(self, raw_df: DataFrame) -> bool:
        """Return whether `read` can alter a value. For doubles, it nulls NaN and infinity."""
        type_matches = dict(raw_df.dtypes)[self.name] == self.data_type
        return (
            not type_matches or self.data_type == "double" or self.normalize is not None
        )

    def read(self, raw_df: DataFrame) -> Column:
        """Return this field's column in `raw_df`, normalised and converted to `data_type`."""
        if self.normalize:
            normalized = self.normalize(F.col(self.name).cast("string"))
            return convert(normalized, "string", self.data_type)
        return convert(F.col(self.name), dict(raw_df.dtypes)[self.name], self.data_type)


@dataclass(frozen=True)
class TableRules:
    """Validation rules for a source table. The `key` column must be unique."""

    source: str
    key: str
    fields: Sequence[Field]

    @property
    def names(self) -> list[str]:
        return [field.name for field in self.fields]

    def field(self, name: str) -> Field:
        if name not in self.names:
            raise KeyError(f"{self.source} has no column {name}")
        return self.fields[self.names.index(name)]

    def read_key(self, raw_df: DataFrame) -> Column:
        return self.field(self.key).read(raw_df)

    def with_checks(
        self, checks_by_column: Mapping[str, Sequence[Check]]
    ) -> "TableRules":
        """Return a copy of the rules with additional checks on the given columns."""
        extended = {
            name: replace(self.field(name), checks=[*self.field(name).checks, *checks])
            for name, checks in checks_by_column.items()
        }
        return replace(
            self, fields=[extended.get(field.name, field) for field in self.fields]
        )


def failure_label(column: str, check: str) -> str:
    return f"{column}{NAME_SEPARATOR}{check}"


def in_range(
    *, above: Bound = None, at_least: Bound = None, at_most: Bound = None
) -> Check:
    """Check that a number or timestamp is within the given bounds."""
    bounds = [(operator.gt, above), (operator.ge, at_least), (operator.le, at_most)]

    def is_in_range(value: Column) -> Column:
        comparisons = (
            compare(
                value, time_literal(bound) if isinstance(bound, datetime) else bound
            )
            for compare, bound in bounds
            if bound is not None
        )
        return reduce(operator.and_, comparisons)

    return Check("range", is_in_range)


def one_of(allowed: Sequence[str]) -> Check:
    """Check that a value exactly matches one of the allowed values."""
    return Check("allowed", lambda value: value.isin(*allowed))


def min_length(code_points: int, trimmed: bool = False) -> Check:
    """Check a string's minimum length in code points, optionally after trimming whitespace."""
    return Check(
        "length", lambda text: F.length(trim(text) if trimmed else text) >= code_points
    )


def matching(pattern: str) -> Check:
    """Check that a string fully matches the regex."""
    return Check("pattern", lambda text: matches(text, pattern))


def not_matching(pattern: str) -> Check:
    """Check that a string does not fully match the regex."""
    return Check("pattern", lambda text: ~matches(text, pattern))
