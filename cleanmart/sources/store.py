"""Output tables with atomic commits, so an interrupted job never exposes a partial write.

Spark's overwrite mode deletes a table before writing its replacement. Instead, each load is written
to a new directory and committed by a small manifest listing the table's directories::

    <store>/<table>/_manifests/00000002.json
    <store>/<table>/load-00000001-<random>/
    <store>/<table>/load-00000002-<random>/

Readers use the latest manifest, so they only see committed loads, and a job can compute a table
from its own previous version. Each table supports one writer at a time.
"""

import json
import logging
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import asdict, dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from cleanmart.operators.frames import empty_frame, has_columns
from cleanmart.runtime import files
from cleanmart.runtime.scratch import COMPACT_PARQUET, scratch_folder

log = logging.getLogger(__name__)

LOAD_PREFIX = "load-"

# These options let non-empty strings round-trip through CSV unchanged, including whitespace.
FORMAT_OPTIONS = {
    "parquet": {},
    "csv": {
        "header": True,
        "quoteAll": True,
        "escape": '"',
        "charToEscapeQuoteEscaping": '"',
        "multiLine": True,
        "lineSep": "\n",
        "ignoreLeadingWhiteSpace": False,
        "ignoreTrailingWhiteSpace": False,
    },
}

# Multiline CSV is not splittable anyway, so gzip does not reduce read parallelism.
COMPRESSION = {"parquet": COMPACT_PARQUET, "csv": {"compression": "gzip"}}


@dataclass(frozen=True)
class Manifest:
    """Metadata for one table version. `batch_id` is the last micro-batch it includes."""

    version: int
    folders: list[str]
    file_format: str
    schema: dict
    batch_id: int | None


class Table:
    """A stored table with atomic overwrite and append."""

    def __init__(self, store: "Store", name: str):
        self.store = store
        self.spark = store.spark
        self.name = name
        self.path = f"{store.path}/{name}"
        self._last_seen: Manifest | None = None
        self._opened: dict[int, DataFrame] = {}

    def exists(self) -> bool:
        return self._manifest() is not None

    def file_format(self) -> str:
        return self._manifest().file_format

    def schema(self) -> StructType:
        return StructType.fromJson(self._manifest().schema)

    def folders(self) -> list[str]:
        """Return the data directories of the current version."""
        manifest = self._manifest()
        return [f"{self.path}/{name}" for name in manifest.folders] if manifest else []

    def has_batch(self, batch_id: int) -> bool:
        """Return whether this micro-batch is already committed and must be skipped on replay."""
        manifest = self._manifest()
        return (
            bool(manifest)
            and manifest.batch_id is not None
            and manifest.batch_id >= batch_id
        )

    def read(self) -> DataFrame:
        manifest = self._manifest()
        if manifest is None:
            raise FileNotFoundError(f"No table has been stored at {self.path}")
        if manifest.version not in self._opened:
            self._opened = {manifest.version: self._open(manifest, manifest.folders)}
        return self._opened[manifest.version]

    def read_or_empty(self, schema: StructType | str) -> DataFrame:
        """Read the table, or return an empty DataFrame with `schema` if it does not exist."""
        return self.read() if self.exists() else empty_frame(self.spark, schema)

    def register_view(self) -> None:
        """Register the current version as a temporary view named after the table."""
        self.store.publish(partial(self.read().createOrReplaceTempView, self.name))

    def replace(
        self,
        rows: DataFrame,
        file_format: str = "parquet",
        partition_by: Sequence[str] = (),
        batch_id: int | None = None,
        rows_per_file: int | None = None,
    ) -> DataFrame:
        """Overwrite the table with `rows` and return the stored result."""
        layout = {"partitionBy": list(partition_by)}
        if rows_per_file:
            layout["maxRecordsPerFile"] = rows_per_file
        self._write_load(rows, [], file_format, batch_id, **layout)
        return self.read()

    def append(
        self,
        rows: DataFrame,
        partition_by: Sequence[str] = (),
        batch_id: int | None = None,
    ) -> None:
        """Append `rows` to a Parquet table without rewriting existing files.

        `rows` must include all of the table's columns. New columns are null for existing rows.
        """
        manifest = self._manifest()
        if manifest:
            table_schema = StructType.fromJson(manifest.schema)
            if manifest.file_format != "parquet" or not has_columns(rows, table_schema):
                raise ValueError(
                    f"Can't append {rows.dtypes} to {self.path}: {manifest}"
                )
            rows = rows.select(*dict.fromkeys([*table_schema.names, *rows.columns]))
        retained = manifest.folders if manifest else []
        self._write_load(
            rows, retained, "parquet", batch_id, partitionBy=list(partition_by)
        )

    def merge_last_loads(
        self, n_loads: int, rewrite: Callable[[DataFrame], DataFrame]
    ) -> None:
        """Compact the last `n_loads` loads of an unpartitioned table into one using `rewrite`."""
        manifest = self._manifest()
        retained = manifest.folders[:-n_loads]
        to_compact = manifest.folders[-n_loads:]
        self._write_load(
            rewrite(self._open(manifest, to_compact)),
            retained,
            manifest.file_format,
            None,
        )

    def unused_folders(self) -> list[str]:
        """List replaced or incomplete loads for a retention job to delete between runs."""
        names = files.list_names(self.spark, self.path)
        load_dirs = {
            f"{self.path}/{name}" for name in names if name.startswith(LOAD_PREFIX)
        }
        return sorted(load_dirs - set(self.folders()))

    def discard_replaced_loads(self) -> None:
        """Delete the `unused_folders` that this application created."""
        for load_dir in filter(None, map(files.OwnFolder.at, self.unused_folders())):
            load_dir.remove()

    def _open(self, manifest: Manifest, load_names: Sequence[str]) -> DataFrame:
        schema = StructType.fromJson(manifest.schema)
        load_dirs = [f"{self.path}/{name}" for name in load_names]
        # Each load has its own partition directories, which Spark otherwise rejects as conflicting.
        options = {
            **FORMAT_OPTIONS[manifest.file_format],
            "ignoreInvalidPartitionPaths": True,
        }
        df = self.spark.read.load(load_dirs, manifest.file_format, schema, **options)
        return df.select(*schema.names)

    def _write_load(
        self,
        rows: DataFrame,
        kept: list[str],
        file_format: str,
        batch_id: int | None,
        **layout,
    ) -> None:
        previous = self._manifest()
        version = previous.version + 1 if previous else 1
        if batch_id is None and previous:
            batch_id = previous.batch_id
        load_dir = files.OwnFolder(self.spark, self.path, f"{LOAD_PREFIX}{version:08d}")
        options = FORMAT_OPTIONS[file_format] | COMPRESSION[file_format]
        rows.write.save(load_dir.path, file_format, "append", **layout, **options)
        log.info("Wrote %s", load_dir.path)
        schema = rows.schema.jsonValue()
        manifest = Manifest(
            version, [*kept, load_dir.name], file_format, schema, batch_id
        )
        path = self._manifest_path(version)
        manifest_json = json.dumps(asdict(manifest))
        self.store.publish(partial(files.create_text, self.spark, path, manifest_json))
        self._last_seen = manifest

    def _manifest(self) -> Manifest | None:
        cached = self._last_seen
        if cached is None or files.exists(
            self.spark, self._manifest_path(cached.version + 1)
        ):
            directory = f"{self.path}/_manifests"
            names = [
                name
                for name in files.list_names(self.spark, directory)
                if name[0].isdigit()
            ]
            if names:
                manifest_json = files.read_text(self.spark, f"{directory}/{names[-1]}")
                self._last_seen = Manifest(**json.loads(manifest_json))
        return self._last_seen

    def _manifest_path(self, version: int) -> str:
        return f"{self.path}/_manifests/{version:08d}.json"


class Store:
    """A directory of tables. Without a `path`, tables are deleted when the application exits."""

    def __init__(self, spark: SparkSession, path: str | None = None):
        self.spark = spark
        self.path = (
            str(path).rstrip("/") if path else scratch_folder(spark, "output").path
        )
        self._tables: dict[str, Table] = {}
        self._held_back: list[Callable[[], None]] | None = None
        if not path:
            log.info(
                "No output folder was given, so tables are removed when the application ends"
            )

    def table(self, name: str) -> Table:
        return self._tables.setdefault(name, Table(self, name))

    def tables(self) -> list[Table]:
        """Return all tables that exist in the store."""
        return [table for table in self.all_tables() if table.exists()]

    def all_tables(self) -> list[Table]:
        """Return all tables, including those whose first load was never committed."""
        return list(
            map(self.table, files.list_names(self.spark, self.path, only_folders=True))
        )

    @contextmanager
    def publishing_together(self) -> Iterator[None]:
        """Defer commits so other readers see no load from this block until all are written.

        A full load takes hours and assigns new surrogate keys. Without this, a query during the
        load or after a failure would join the new dimensions to the old facts.
        """
        pending_commits = self._held_back = []
        try:
            yield
            for commit in pending_commits:
                commit()
        except BaseException:
            self._tables.clear()
            raise
        finally:
            self._held_back = None

    def publish(self, commit: Callable[[], None]) -> None:
        """Run `commit` to make a load visible, either now or when `publishing_together` exits."""
        if self._held_back is None:
            commit()
        else:
            self._held_back.append(commit)
