"""Backfill a streaming load from historical data in micro-batches, including data added later.

Directory sources are streamed in place. Spark can't split a file across micro-batches, so if a
directory starts with very few files, those are streamed from a copy split into smaller files. A
single file or DataFrame can't be streamed directly, so each run copies the rows not yet copied.
"""

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cleanmart.operators.frames import conform_to_schema
from cleanmart.runtime import files
from cleanmart.runtime.parallel import map_concurrently
from cleanmart.runtime.session import task_slots
from cleanmart.sources.inputs import Inputs, input_path, read_input
from cleanmart.sources.landing import LandingFolder
from cleanmart.streaming.base import StreamingLoad, watch_folder

# Target number of micro-batches per backfill. More are used if the per-batch file limit is reached.
BACKFILL_BATCHES = 3
MAX_FILES_PER_BATCH = 10_000
MIN_ROWS_PER_FILE = 20_000


def backfill(load: StreamingLoad, data: Inputs, *names: str) -> DataFrame:
    """Stream unprocessed rows of the named input tables through the load and return its result."""
    spark = load.store.spark

    def build_stream(index: int) -> DataFrame:
        df = read_input(spark, data, names[index])
        schema = load.input_schemas[index]
        source = input_path(data, names[index])
        copy_root = f"{load.checkpoint}-input-{index}"
        if files.exists(spark, f"{copy_root}/copy") or not (
            source and files.is_folder(spark, source)
        ):
            return _stream_from_copy(conform_to_schema(df, schema), f"{copy_root}/copy")
        is_first_run = not files.exists(spark, load.checkpoint)
        return conform_to_schema(
            _stream_from_folder(df, source, f"{copy_root}/head", is_first_run), schema
        )

    return load.catch_up(*map_concurrently(spark, build_stream, range(len(names))))


def backfill_files(load: StreamingLoad, archive_df: DataFrame, feed: str) -> DataFrame:
    """Backfill a load from one feed's files in an archive of `(file_path, feed, content)` rows."""
    feed_df = archive_df.filter(F.col("feed") == feed)
    landing = LandingFolder.restore(feed_df, f"{load.store.path}/{load.name}_backfill")
    return load.catch_up(landing.watch(_files_per_batch(feed_df.count())))


def _stream_from_folder(
    df: DataFrame, source: str, copy_dir: str, is_first_run: bool
) -> DataFrame:
    spark = df.sparkSession
    n_files = files.count_input_files(df)
    path_col = "_metadata.file_path"
    stream_df = watch_folder(spark, source, df.schema, _files_per_batch(n_files))
    if (
        is_first_run
        and n_files < BACKFILL_BATCHES
        and not files.exists(spark, copy_dir)
    ):
        _write_batch_files(df.withColumn("_source_file", F.col(path_col)), copy_dir)
    if not files.exists(spark, copy_dir):
        return stream_df
    copied_files = (
        spark.read.parquet(copy_dir)
        .select("_source_file")
        .distinct()
        .take(BACKFILL_BATCHES)
    )
    remaining_df = stream_df.filter(
        ~F.col(path_col).isin([row[0] for row in copied_files])
    )
    return _watch_batch_files(df, copy_dir).unionByName(remaining_df)


def _stream_from_copy(df: DataFrame, copy_dir: str) -> DataFrame:
    if files.exists(df.sparkSession, copy_dir):
        df = df.exceptAll(
            df.sparkSession.read.parquet(copy_dir, recursiveFileLookup=True)
        )
    _write_batch_files(df, copy_dir)
    return _watch_batch_files(df, copy_dir)


def _write_batch_files(df: DataFrame, path: str) -> None:
    """Atomically write enough files for each micro-batch to use the available task slots."""
    spark = df.sparkSession
    rows_per_batch = _items_per_part(df.count(), BACKFILL_BATCHES)
    files_per_batch = min(
        task_slots(spark), _items_per_part(rows_per_batch, MIN_ROWS_PER_FILE)
    )
    staging_dir = files.OwnFolder(spark, path.rpartition("/")[0], "slices")
    writer = df.write.option(
        "maxRecordsPerFile", _items_per_part(rows_per_batch, files_per_batch)
    )
    writer.parquet(staging_dir.path, "append")
    staging_dir.move(
        f"{path}/{staging_dir.name}" if files.exists(spark, path) else path
    )


def _watch_batch_files(df: DataFrame, path: str) -> DataFrame:
    spark = df.sparkSession
    copy_df = spark.read.schema(df.schema).parquet(path, recursiveFileLookup=True)
    files_per_batch = _files_per_batch(files.count_input_files(copy_df))
    return watch_folder(
        spark, path, df.schema, files_per_batch, recursiveFileLookup=True
    )


def _files_per_batch(n_files: int) -> int:
    return min(max(round(n_files / BACKFILL_BATCHES), 1), MAX_FILES_PER_BATCH)


def _items_per_part(total: int, n_parts: int) -> int:
    return max(math.ceil(total / n_parts), 1)
