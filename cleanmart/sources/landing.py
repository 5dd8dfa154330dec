"""File discovery in the landing zone."""

import re
from collections.abc import Iterator
from dataclasses import dataclass
from urllib.parse import quote, unquote, urlsplit

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cleanmart.operators.frames import empty_frame
from cleanmart.runtime.files import (
    TaskFiles,
    exists,
    list_files,
    make_folder,
    qualify_path,
)
from cleanmart.runtime.scratch import scratch_folder

FILE_SCHEMA = "file_path string, feed string, content binary"
BINARY_FILE_SCHEMA = (
    "path string, modificationTime timestamp, length bigint, content binary"
)

# By default, a file stream ignores files modified more than a week before the newest file.
MAX_FILE_AGE = "36500d"

# Characters that are invalid in Hadoop paths, would hide a file or would allow path traversal.
_UNSAFE_PATH_PATTERN = re.compile(r"[%+:*?\[\]{}\\\x00-\x1f]|(?<![^/])[._/]|/\Z")


@dataclass(frozen=True)
class LandingFolder:
    """Lists incoming files as `(file_path, feed, uri)` rows without reading their contents.

    For a file in a subdirectory, the feed is the subdirectory's name and `file_path` is relative
    to it. For a top-level file, the feed is the file name up to the first underscore or dot.

    As usual in Spark, names starting with a dot or an underscore are skipped, so a producer can
    upload under such a name and rename when done. `escaped` indicates percent-encoded names.
    """

    spark: SparkSession
    path: str
    escaped: bool = False

    @classmethod
    def restore(cls, archive_df: DataFrame, path: str | None = None) -> "LandingFolder":
        """Write archived `(file_path, content)` rows as files, by default to a scratch directory.

        If the archive has a `feed` column, each feed is written to its own subdirectory.
        """
        spark = archive_df.sparkSession
        path = path or scratch_folder(spark, "landing").path
        root = qualify_path(spark, path)
        path_columns = [
            name for name in ("feed", "file_path") if name in archive_df.columns
        ]

        def write_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            storage = TaskFiles()
            for batch in batches:
                for file in batch.to_pylist():
                    relative_path = "/".join(
                        _escape(file[column]) for column in path_columns
                    )
                    storage.write(f"{root}/{quote(relative_path)}", file["content"])
                yield batch.select(["file_path"])

        archive_df.mapInArrow(write_files, "file_path string").write.format(
            "noop"
        ).mode("append").save()
        return cls(spark, path, escaped=True)

    def files(self) -> DataFrame:
        """List all files, including empty ones. Return no rows if the directory is missing."""
        if not exists(self.spark, self.path):
            return self._name(empty_frame(self.spark, "uri string"))
        return self._name(list_files(self.spark, self.path))

    def watch(self, files_per_batch: int = 10_000) -> DataFrame:
        """Stream non-empty files as they arrive, creating the directory if it is missing."""
        make_folder(self.spark, self.path)
        reader = self.spark.readStream.format("binaryFile").schema(BINARY_FILE_SCHEMA)
        reader = reader.options(
            maxFilesPerTrigger=files_per_batch, maxFileAge=MAX_FILE_AGE
        )
        files_df = reader.load(self.path, recursiveFileLookup=True)
        return self._name(files_df.select(F.col("_metadata.file_path").alias("uri")))

    def _name(self, df: DataFrame) -> DataFrame:
        root = unquote(urlsplit(qualify_path(self.spark, self.path)).path).rstrip("/")
        encoded_path = F.regexp_replace("uri", r"\A[^/]*:(//[^/]*)?", "")
        path = F.url_decode(F.replace(encoded_path, F.lit("+"), F.lit("%2B")))
        relative_path = F.substr(path, F.lit(len(root) + 2))
        parts = F.split(
            F.url_decode(relative_path) if self.escaped else relative_path, "/", 2
        )
        name_prefix = F.regexp_extract(parts[0], r"\A[^_.]*", 0)
        feed = F.when(F.size(parts) > 1, parts[0]).otherwise(name_prefix)
        return df.select(
            F.element_at(parts, -1).alias("file_path"), feed.alias("feed"), "uri"
        )


def _escape(name: str) -> str:
    return _UNSAFE_PATH_PATTERN.sub(lambda match: f"%{ord(match[0]):02X}", name)
