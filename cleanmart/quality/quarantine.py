"""Quarantine rejected rows as CSV, preserving their raw values for manual review and correction."""

from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from cleanmart.functions.text import map_aliases
from cleanmart.operators.frames import empty_frame, union_all
from cleanmart.operators.merging import find_new_rows
from cleanmart.operators.skew import lookup_join
from cleanmart.quality.integrity import ORPHANED_BY
from cleanmart.quality.rules import TableRules
from cleanmart.quality.validation import (
    FAILED_CHECKS,
    Verdicts,
    has_failed,
    validate_each,
)
from cleanmart.runtime.files import exists
from cleanmart.sources.store import Table

ORPHAN_REASON = "fk_violation_reason"

# Foreign key violation message. In English: "<column> is missing from <parent> (<count> records)".
ORPHAN_REASON_FORMAT = "%s отсутствует в %s (%d записей)"

Repairs = Mapping[str, Callable[[Column], Column]]


class Quarantine:
    """A source's quarantine table: its raw columns, `failed_checks` and `fk_violation_reason`."""

    def __init__(self, table: Table, raw_schema: StructType):
        self.table = table
        self.schema = StructType(list(raw_schema))
        self.schema.add(FAILED_CHECKS, "string").add(ORPHAN_REASON, "string")

    @classmethod
    def stored(cls, table: Table) -> "Quarantine":
        """Open an existing quarantine table using its stored schema."""
        raw_fields = [
            f for f in table.schema() if f.name not in (FAILED_CHECKS, ORPHAN_REASON)
        ]
        return cls(table, StructType(raw_fields))

    def read(self) -> DataFrame:
        """Read the quarantined rows. A missing, empty or header-only table yields no rows."""
        spark = self.table.spark
        if any(exists(spark, folder) for folder in self.table.folders()):
            return self.table.read()
        return empty_frame(spark, self.schema)

    def replace(self, results: Verdicts) -> None:
        """Overwrite the quarantine with the rejected and orphaned rows in `results`."""
        self.write(results.rejected(), *_orphans_with_reason(results))

    def add_orphans(self, results: Verdicts) -> None:
        """Add the orphans in `results` to the existing quarantined rows."""
        self.write(self.read(), *_orphans_with_reason(results))

    def waiting(
        self, rules: TableRules, incoming: DataFrame, repairs: Repairs | None = None
    ) -> DataFrame:
        """Return rows to retry: orphans, whose parents may now exist, and repairable rejects.

        Values are raw unless changed by `repairs`. Rows whose key is in `incoming` are excluded.
        """
        retry_df = self.read().filter(F.isnotnull(ORPHAN_REASON))
        if repairs:
            retry_df = retry_df.unionByName(self._repaired(rules, repairs))
        return _without_keys_of(retry_df, incoming, rules).drop(
            FAILED_CHECKS, ORPHAN_REASON
        )

    def settle(self, results: Verdicts, repairs_applied: bool = False) -> None:
        """Remove the retried rows accepted in `results` and quarantine its orphans with a reason.

        Rows that still fail validation keep their raw values. The write is skipped if no rows were
        accepted and no repairs were applied.
        """
        if repairs_applied or not results.accepted().isEmpty():
            valid_df = results.rows.filter(F.isnull(FAILED_CHECKS))
            remaining_df = _without_keys_of(self.read(), valid_df, results.rules)
            self.write(remaining_df, *_orphans_with_reason(results))

    def accumulate(self, results: Verdicts) -> None:
        """Add the rejects in `results`, deduplicated, and replace stored orphans with its own."""
        existing_rejects = (
            self.read().filter(F.isnull(ORPHAN_REASON)).drop(ORPHAN_REASON)
        )
        rejects = existing_rejects.unionByName(results.rejected()).distinct()
        self.write(rejects, *_orphans_with_reason(results))

    def write(self, *dfs: DataFrame) -> None:
        """Overwrite the quarantine with the union of `dfs`. Missing reason columns are null."""
        combined_df = union_all([empty_frame(self.table.spark, self.schema), *dfs])
        self.table.replace(combined_df, "csv")

    def judge_repairs(self, rules: TableRules, repairs: Repairs) -> Verdicts:
        """Apply `repairs` to the rejected rows and revalidate them.

        Orphans and rows with duplicate keys are excluded, as repairing values cannot fix them.
        """
        repaired_df = self._repaired(rules, repairs).drop(FAILED_CHECKS, ORPHAN_REASON)
        return validate_each(repaired_df, rules).staged()

    def replay(self, rules: TableRules, repairs: Repairs, target: Table) -> DataFrame:
        """Repair rejected rows, move those that now pass validation to `target`, and return them.

        The target table is written first and only new keys are appended, so an interrupted replay
        is safe to rerun.
        """
        results = self.judge_repairs(rules, repairs)
        target.append(find_new_rows(target.read(), results.accepted(), rules.key))
        self.settle(results)
        return results.accepted()

    def _repaired(self, rules: TableRules, repairs: Repairs) -> DataFrame:
        if rules.key in repairs:
            raise ValueError(
                "A repaired key could clash with another row's; reload the source"
            )
        rejects = self.read().filter(~has_failed(rules.key, "unique"))
        for name, repair in repairs.items():
            rejects = rejects.withColumn(
                name, repair(F.col(name)).cast(self.schema[name].dataType)
            )
        return rejects


def _without_keys_of(
    df: DataFrame, exclude_df: DataFrame, rules: TableRules
) -> DataFrame:
    keys = exclude_df.select(rules.read_key(exclude_df).alias("_key")).distinct()
    return lookup_join(
        df.withColumn("_key", rules.read_key(df)), keys, "_key", "anti"
    ).drop("_key")


def _orphans_with_reason(results: Verdicts) -> list[DataFrame]:
    """Return the raw orphans with a violation reason, or `[]` if no foreign keys were checked."""
    if not results.foreign_keys:
        return []
    parent_by_column = {fk.column: fk.parent_name for fk in results.foreign_keys}
    parent_name = map_aliases(F.col(ORPHANED_BY), parent_by_column)
    reason = F.format_string(
        ORPHAN_REASON_FORMAT, ORPHANED_BY, parent_name, "n_records"
    )
    return [
        results.orphans().select(
            *results.delivered_columns(), reason.alias(ORPHAN_REASON)
        )
    ]
