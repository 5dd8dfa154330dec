"""Export stored tables to fixed paths for external consumers that don't use this library."""

import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from cleanmart.runtime import files
from cleanmart.runtime.parallel import map_concurrently
from cleanmart.sources.store import FORMAT_OPTIONS, Store

log = logging.getLogger(__name__)

# Subdirectories of the publish path for staged tables and superseded exports from previous runs.
DRAFTS, RETIRED = "_drafts", "_retired"

# Published CSV is uncompressed, and Parquet uses only widely supported encodings.
CODECS = {"parquet": "zstd", "csv": "none"}


class Publication:
    """Publishes each table's current snapshot to `<path>/<table>` as plain Parquet or CSV.

    The library only deletes directories created by the running application. Output left by previous
    runs is moved out of the published paths, and `leftovers` lists it for a retention job.
    """

    def __init__(self, store: Store, path: str):
        self.store = store
        self.spark = store.spark
        self.path = str(path).rstrip("/")
        if files.qualify_path(self.spark, self.path) == files.qualify_path(
            self.spark, store.path
        ):
            raise ValueError("Tables can't be published in the folder that stores them")

    def publish(self, names: Sequence[str], without: Sequence[str] = ()) -> None:
        """Publish tables, excluding the `without` columns, and clean up superseded data.

        All tables are staged first and then renamed into place, so a failed write leaves the
        previous publication intact. If interrupted, publish again.
        """
        staging_root = f"{self.path}/{DRAFTS}"
        staging_dirs = {
            name: files.OwnFolder(self.spark, staging_root, name) for name in names
        }

        def stage_table(name: str) -> None:
            table = self.store.table(name)
            df = table.read().drop(*without)
            file_format = table.file_format()
            options = {
                **FORMAT_OPTIONS[file_format],
                "compression": CODECS[file_format],
            }
            df.write.save(staging_dirs[name].path, file_format, "append", **options)

        try:
            map_concurrently(self.spark, stage_table, names)
            for name in names:
                self._swap_in(staging_dirs[name], f"{self.path}/{name}")
                del staging_dirs[name]
        finally:
            for staging_dir in staging_dirs.values():
                staging_dir.remove()
        for table in self.store.all_tables():
            table.discard_replaced_loads()
        for unused_dir in self.leftovers():
            log.warning(
                "An earlier run left %s, which nothing needs any more", unused_dir
            )

    def read(self, name: str, reader: SparkSession | None = None) -> DataFrame:
        """Read a published table as an external tool would, in `reader` or the store's session."""
        file_format = self.store.table(name).file_format()
        options = {**FORMAT_OPTIONS[file_format], "recursiveFileLookup": True}
        return (reader or self.spark).read.load(
            f"{self.path}/{name}", file_format, **options
        )

    def leftovers(self) -> list[str]:
        """List superseded and partially written directories under the store and publish paths."""
        unused_dirs = [
            path for table in self.store.all_tables() for path in table.unused_folders()
        ]
        for parent in (f"{self.path}/{DRAFTS}", f"{self.path}/{RETIRED}"):
            unused_dirs += [
                f"{parent}/{name}" for name in files.list_names(self.spark, parent)
            ]
        return unused_dirs

    def _swap_in(self, staging_dir: files.OwnFolder, target: str) -> None:
        previous_dir = files.OwnFolder.at(target)
        retired_path = f"{self.path}/{RETIRED}/{staging_dir.name}"
        if previous_dir:
            previous_dir.move(retired_path)
        elif files.exists(self.spark, target):
            files.rename(self.spark, target, retired_path)
        staging_dir.move(target)
        if previous_dir:
            previous_dir.remove()
