"""Apply all rules to each row and derive valid rows, rejected rows and data quality reports."""

from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cleanmart.functions.text import null_sentinels
from cleanmart.operators.duplicates import distinct_versions
from cleanmart.operators.frames import aggregate_to_rows, evaluate_once, small_frame
from cleanmart.operators.skew import HotKeys
from cleanmart.quality.integrity import (
    ORPHANED_BY,
    ForeignKey,
    mark_orphans,
    mark_orphans_by_key,
)
from cleanmart.quality.rules import (
    FAILURE_SEPARATOR,
    NAME_SEPARATOR,
    Field,
    TableRules,
    failure_label,
)
from cleanmart.runtime.scratch import COMPACT_PARQUET, stage, stage_and_count

RAW_VALUES = "delivered"
FAILED_CHECKS = "failed_checks"
RESERVED_NAMES = {
    RAW_VALUES,
    FAILED_CHECKS,
    ORPHANED_BY,
    "record_id",
    "n_copies",
    "key_is_shared",
}

# Parquet readers can only skip whole pages, so limit each page to one Spark batch.
STAGING_OPTIONS = COMPACT_PARQUET | {"parquet.page.row.count.limit": "4096"}


class TooManyRejects(RuntimeError):
    """Raised when a source's percentage of valid rows is below the required threshold."""


@dataclass(frozen=True)
class Verdicts:
    """Row-level validation results.

    `rows` contains the converted columns and the `extra` columns that have no rules, plus
    `delivered` (a struct of the raw values of the converted columns), `n_copies`,
    `failed_checks` (null if the row passes all rules) and `orphaned_by` (the foreign key that an
    otherwise valid row violates).

    `totals` holds any counts collected by `staged`. They are only valid while `rows` is unchanged.
    """

    rules: TableRules
    rows: DataFrame
    extra: Sequence[str] = ()
    foreign_keys: Sequence[ForeignKey] = ()
    totals: Mapping[str, int] | None = None

    def delivered_columns(self) -> list[Column]:
        """Return expressions for the raw values in `rows`, with sentinel strings set to null."""
        return [
            _raw_column(self.rows, name) for name in (*self.rules.names, *self.extra)
        ]

    def accepted(self) -> DataFrame:
        """Return the converted rows that pass all rules and foreign key checks."""
        return self.rows.filter(_is_accepted()).drop(
            RAW_VALUES, "n_copies", FAILED_CHECKS, ORPHANED_BY
        )

    def rejected(self) -> DataFrame:
        """Return the raw values and `failed_checks` of rows that fail a rule."""
        rejected_df = self.rows.filter(F.isnotnull(FAILED_CHECKS))
        return rejected_df.select(*self.delivered_columns(), FAILED_CHECKS)

    def orphans(self) -> DataFrame:
        """Return valid rows with a missing parent, and the count per foreign key as `n_records`."""
        orphans_df = self.rows.filter(F.isnotnull(ORPHANED_BY))
        if self.totals and self.foreign_keys:
            count_exprs = (
                F.when(
                    F.col(ORPHANED_BY) == key.column, self.totals[f"n_orphans_{index}"]
                )
                for index, key in enumerate(self.foreign_keys)
            )
            return orphans_df.withColumn(
                "n_records", F.coalesce(*count_exprs).cast("bigint")
            )
        orphan_counts_df = orphans_df.groupBy(ORPHANED_BY).agg(
            F.count("*").alias("n_records")
        )
        return orphans_df.join(F.broadcast(orphan_counts_df), ORPHANED_BY)

    def with_foreign_keys(
        self, foreign_keys: Sequence[ForeignKey], by_key: bool = False
    ) -> "Verdicts":
        """Check the referential integrity of valid rows, recording the first violated foreign key.

        `by_key` shuffles IDs instead of full rows and adds parent columns to valid rows only.
        Use it only on results from `validate` where the primary key is a required field.
        """
        is_valid = F.isnull(FAILED_CHECKS)
        if by_key:
            flagged_df = mark_orphans_by_key(
                self.rows, foreign_keys, self.rules.key, is_valid
            )
        else:
            violated_key = F.when(is_valid, F.col(ORPHANED_BY))
            flagged_df = mark_orphans(self.rows, foreign_keys).withColumn(
                ORPHANED_BY, violated_key
            )
        return replace(self, rows=flagged_df, foreign_keys=foreign_keys, totals=None)

    def refused(self) -> "Verdicts":
        """Filter the results to rejected and orphaned rows."""
        return replace(self, rows=self.rows.filter(~_is_accepted()), totals=None)

    def slim(self) -> "Verdicts":
        """Null out the raw values of accepted rows, which are not needed downstream."""
        retained_raw_values = F.when(~_is_accepted(), F.col(RAW_VALUES))
        return replace(self, rows=self.rows.withColumn(RAW_VALUES, retained_raw_values))

    def staged(self, with_totals: bool = False) -> "Verdicts":
        """Materialize the final results so that multiple outputs can reuse them.

        Each file is sorted by outcome (rejected, orphaned, accepted), so filtering on one outcome
        skips the other pages. `with_totals` collects counts during the write, which avoids extra
        scans in `summary`, `column_report` and `orphans`.
        """
        outcome_flags = F.isnull(FAILED_CHECKS), F.isnull(ORPHANED_BY)
        sorted_df = self.slim().rows.sortWithinPartitions(
            *outcome_flags, self.rules.key
        )
        if not with_totals:
            return replace(self, rows=stage(sorted_df, **STAGING_OPTIONS))
        sum_exprs = (
            _sum_or_zero(expr).alias(name) for name, expr in self._tallies().items()
        )
        staged_df, totals = stage_and_count(sorted_df, sum_exprs, **STAGING_OPTIONS)
        return replace(self, rows=staged_df, totals=totals)

    def summary(self) -> DataFrame:
        """Return the input, distinct, valid and rejected row counts, ignoring foreign keys."""
        n_total = _sum_or_zero("n_total")
        n_rejected = _sum_or_zero("n_rejected")
        clean_pct = F.try_divide(100 * (n_total - n_rejected), n_total)
        return self._tallied().agg(
            self._source(),
            _sum_or_zero("n_delivered").alias("n_delivered"),
            n_total.alias("n_total"),
            (n_total - n_rejected).alias("n_clean"),
            n_rejected.alias("n_rejected"),
            F.coalesce(clean_pct, F.lit(100.0)).alias("clean_pct"),
            (n_rejected == 0).alias("is_valid"),
        )

    def require(self, min_clean_pct: float) -> None:
        """Raise `TooManyRejects` if the percentage of valid rows is below `min_clean_pct`."""
        clean_pct = self.summary().first().clean_pct if min_clean_pct > 0 else 100.0
        if clean_pct < min_clean_pct:
            raise TooManyRejects(
                f"Only {clean_pct:.2f}% of the {self.rules.source} are clean, not {min_clean_pct}%"
            )

    def failure_cases(self) -> DataFrame:
        """Return one row per rejected record and failed check, with the raw ID and value."""
        string_cols = {name: F.col(name).cast("string") for name in self.rules.names}
        column_name = F.substring_index("_failure", NAME_SEPARATOR, 1)
        value = F.coalesce(
            *(F.when(column_name == name, col) for name, col in string_cols.items())
        )
        failures_df = self.rejected().withColumn("_failure", F.explode(failure_list()))
        return failures_df.select(
            self._source(),
            string_cols[self.rules.key].alias("record_id"),
            column_name.alias("column_name"),
            F.substr("_failure", F.length(column_name) + 2).alias("check_name"),
            value.alias("failure_case"),
        )

    def distinct_failures(self) -> DataFrame:
        """Return the distinct invalid values per column and check, with their row counts."""
        failures_df = self.failure_cases().drop("record_id")
        return failures_df.groupBy(*failures_df.columns).agg(
            F.count("*").alias("n_rows")
        )

    def check_counts(self) -> DataFrame:
        """Return `n_failed` and `n_failed_alone` for each check, including those with no failures.

        `n_failed_alone` counts the rows that would be accepted if this check were removed.
        """
        checks = [(self.rules.key, "unique")]
        for field in self.rules.fields:
            checks += [
                (field.name, name) for name, _ in _failure_conditions(self.rows, field)
            ]
        labeled_checks = [
            (failure_label(*check), *check) for check in dict.fromkeys(checks)
        ]
        schema = "label string, column_name string, check_name string"

        failures_df = self.rows.select(
            FAILED_CHECKS, F.explode(failure_list()).alias("label")
        )
        counts_df = failures_df.groupBy("label").agg(
            F.count("*").alias("n_failed"),
            F.count_if(F.col("label") == F.col(FAILED_CHECKS)).alias("n_failed_alone"),
        )
        return (
            small_frame(self.rows.sparkSession, schema, labeled_checks)
            .join(counts_df, "label", "left")
            .fillna(0)
            .select(
                self._source(),
                "column_name",
                "check_name",
                "n_failed",
                "n_failed_alone",
            )
        )

    def column_report(self) -> DataFrame:
        """Return each column's data type and null count before and after validation.

        "Before" is measured after normalization and timestamp parsing, but before the rules are
        applied. Unparseable numbers and booleans still count as non-null at that point.
        """
        raw_types = dict(self.rows.select(*self.delivered_columns()).dtypes)

        def build_column_stats(index: int, field: Field) -> Column:
            return F.struct(
                F.lit(field.name).alias("column_name"),
                F.lit(raw_types[field.name]).alias("type_before"),
                F.lit(field.data_type).alias("type_after"),
                _sum_or_zero(f"nulls_before_{index}").alias("nulls_before"),
                _sum_or_zero(f"nulls_after_{index}").alias("nulls_after"),
            )

        stats = (
            build_column_stats(index, field)
            for index, field in enumerate(self.rules.fields)
        )
        return aggregate_to_rows(self._tallied(), stats).select(self._source(), "*")

    def _tallies(self) -> dict[str, Column]:
        """Return per-row metric expressions. Field and foreign key metrics are named by index."""
        metrics = {
            "n_delivered": F.col("n_copies"),
            "n_total": F.lit(1),
            "n_rejected": F.isnotnull(FAILED_CHECKS),
            "n_accepted": _is_accepted(),
        }
        for index, key in enumerate(self.foreign_keys):
            metrics[f"n_orphans_{index}"] = F.col(ORPHANED_BY) == key.column
        for index, field in enumerate(self.rules.fields):
            was_null = F.isnull(field.name)
            if field.data_type not in ("string", "timestamp_ntz"):
                was_null &= _raw_column(self.rows, field.name).isNull()
            metrics[f"nulls_before_{index}"] = was_null
            metrics[f"nulls_after_{index}"] = F.isnull(field.name) & F.isnull(
                FAILED_CHECKS
            )
        return {name: expr.cast("bigint") for name, expr in metrics.items()}

    def _tallied(self) -> DataFrame:
        """Return metrics to sum: one row of precomputed totals if available, else one per record."""
        if self.totals is None:
            return self.rows.select(
                *(expr.alias(name) for name, expr in self._tallies().items())
            )
        schema = ", ".join(f"{name} bigint" for name in self.totals)
        return small_frame(
            self.rows.sparkSession, schema, [(*self.totals.values(),)]
        ).coalesce(1)

    def _source(self) -> Column:
        return F.lit(self.rules.source).alias("source")


def validate(
    raw_df: DataFrame, rules: TableRules, hot: HotKeys | None = None
) -> Verdicts:
    """Validate a table: null out sentinel strings, deduplicate, convert types and run checks.

    Distinct rows with the same key are all rejected, even if otherwise valid, because there is no
    way to tell which is correct. If a declared column is missing, every row fails with
    `<column>:missing`. `hot` optionally specifies the skewed keys.
    """
    df = _with_declared_columns(raw_df, rules)
    is_duplicate = F.isnotnull(rules.key) & F.col("key_is_shared")
    deduped_df = distinct_versions(df, rules.read_key(df), hot)
    return _apply_rules(
        deduped_df, rules, raw_df.columns, is_duplicate, {rules.key: F.col("record_id")}
    )


def validate_each(raw_df: DataFrame, rules: TableRules) -> Verdicts:
    """Validate each row without deduplication or key uniqueness checks. Supports streaming."""
    df = _with_declared_columns(raw_df, rules).withColumn("n_copies", F.lit(1))
    return _apply_rules(df, rules, raw_df.columns, F.lit(False), {})


def null_placeholders(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Replace sentinel strings with null in the given string columns (all of them by default)."""
    string_cols = [name for name, data_type in df.dtypes if data_type == "string"]
    target_cols = (
        string_cols
        if columns is None
        else [name for name in string_cols if name in columns]
    )
    return df.withColumns({name: null_sentinels(F.col(name)) for name in target_cols})


def failure_list() -> Column:
    """Return a row's `failed_checks` as an array."""
    return F.split(FAILED_CHECKS, FAILURE_SEPARATOR)


def has_failed(column_name: str, check_name: str) -> Column:
    """Return whether a rejected row failed the given check."""
    return F.array_contains(failure_list(), failure_label(column_name, check_name))


def _is_accepted() -> Column:
    return F.isnull(FAILED_CHECKS) & F.isnull(ORPHANED_BY)


def _sum_or_zero(column: Column | str) -> Column:
    return F.coalesce(F.sum(column), F.lit(0))


def _with_declared_columns(raw_df: DataFrame, rules: TableRules) -> DataFrame:
    if conflicts := RESERVED_NAMES.intersection([*raw_df.columns, *rules.names]):
        raise ValueError(
            f"Validation needs these column names for itself: {sorted(conflicts)}"
        )
    missing_cols = [name for name in rules.names if name not in raw_df.columns]
    df = null_placeholders(raw_df, rules.names)
    return df.withColumns({name: F.lit(None).cast("string") for name in missing_cols})


def _apply_rules(
    df: DataFrame,
    rules: TableRules,
    input_cols: list[str],
    is_duplicate_key: Column,
    already_converted: Mapping[str, Column],
) -> Verdicts:
    missing_cols = [name for name in rules.names if name not in input_cols]
    extra_cols = [name for name in input_cols if name not in rules.names]
    conversions = {
        field.name: field.read(df) for field in rules.fields if field.changes(df)
    }
    raw_values = F.struct(*dict.fromkeys([rules.key, *conversions]))
    converted_df = df.withColumns(
        {RAW_VALUES: raw_values, **conversions, **already_converted}
    )

    failures = [F.lit(failure_label(name, "missing")) for name in missing_cols]
    failures.append(F.when(is_duplicate_key, failure_label(rules.key, "unique")))
    failures += [
        F.when(condition, failure_label(field.name, check_name))
        for field in rules.fields
        if field.name not in missing_cols
        for check_name, condition in _failure_conditions(converted_df, field)
    ]
    checked_df = converted_df.withColumn(
        FAILED_CHECKS, evaluate_once(F.concat_ws(FAILURE_SEPARATOR, *failures))
    )
    results_df = checked_df.select(
        *rules.names,
        *extra_cols,
        RAW_VALUES,
        "n_copies",
        F.nullif(FAILED_CHECKS, F.lit("")).alias(FAILED_CHECKS),
        F.lit(None).cast("string").alias(ORPHANED_BY),
    )
    return Verdicts(rules, results_df, extra_cols)


def _raw_column(df: DataFrame, name: str) -> Column:
    was_converted = name in df.schema[RAW_VALUES].dataType.names
    return F.col(f"{RAW_VALUES}.{name}" if was_converted else name)


def _failure_conditions(df: DataFrame, field: Field) -> Iterator[tuple[str, Column]]:
    """Yield the name and failure condition of each check on a converted field."""
    value = F.col(field.name)
    is_missing = value.isNull()
    if field.data_type != "string" and not field.lenient:
        has_raw_value = _raw_column(df, field.name).isNotNull()
        yield "type", is_missing & has_raw_value
        is_missing &= ~has_raw_value
    if field.required:
        yield "not_null", is_missing
    for check in field.checks:
        yield check.name, value.isNotNull() & ~check.passes(value)
