"""Idempotent table sinks that write each micro-batch exactly once."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from cleanmart.sources.store import Table

LOADS_PER_MERGE = 16


def replace_idempotently(table: Table, rows: DataFrame, batch_id: int) -> None:
    """Overwrite a table, unless this batch has already been committed.

    The replaced rows stay readable until the next batch so that in-flight queries can finish.
    """
    if not table.has_batch(batch_id):
        table.discard_replaced_loads()
        table.replace(rows, batch_id=batch_id)


def append_once(
    table: Table,
    rows: DataFrame,
    batch_id: int,
    condense: Callable[[DataFrame], DataFrame] = lambda rows: rows,
) -> None:
    """Append to a table, unless this batch has already been committed."""
    if not table.has_batch(batch_id):
        table.append(rows, batch_id=batch_id)
        compact_small_loads(table, batch_id, condense)


def compact_small_loads(
    table: Table,
    batch_id: int,
    condense: Callable[[DataFrame], DataFrame] = lambda rows: rows,
) -> None:
    """Run tiered compaction: merge every 16 batches into one load, every 16 of those, and so on.

    This keeps the directory count low for an unbounded stream, with logarithmic write amplification.
    """
    table.discard_replaced_loads()
    n_loads, n_batches = 1, batch_id + 1
    while n_batches % LOADS_PER_MERGE == 0:
        n_loads += LOADS_PER_MERGE - 1
        n_batches //= LOADS_PER_MERGE
    if n_loads > 1:
        table.merge_last_loads(n_loads, condense)


@dataclass(frozen=True)
class MergeOnReadTable:
    """A table that stores per-batch changes and merges them into one row per key on read.

    Write cost scales with batch size rather than table size. `combine` aggregates a column's values
    across batches, e.g. `max` or `sum`. A `small` table is merged on every write instead.
    """

    table: Table
    schema: StructType | str
    keys: Sequence[str]
    combine: Callable[[Column], Column]
    small: bool = False

    def add(self, changes_df: DataFrame, batch_id: int) -> None:
        if self.small:
            replace_idempotently(
                self.table,
                self._combined(self.read().unionByName(changes_df)),
                batch_id,
            )
        else:
            append_once(self.table, changes_df, batch_id, self._combined)

    def read(self) -> DataFrame:
        return (
            self.stored_changes()
            if self.small
            else self._combined(self.stored_changes())
        )

    def stored_changes(self) -> DataFrame:
        """Return the stored rows without merging, so a key may appear more than once."""
        return self.table.read_or_empty(self.schema)

    def _combined(self, rows: DataFrame) -> DataFrame:
        value_columns = [name for name in rows.columns if name not in self.keys]
        agg_exprs = (self.combine(F.col(name)).alias(name) for name in value_columns)
        return rows.groupBy(*self.keys).agg(*agg_exprs).select(*rows.columns)
