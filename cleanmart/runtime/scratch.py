"""Staging tables in the cluster's shared checkpoint directory.

A staged table survives executor loss, truncates the lineage of iterative jobs, and gives the
optimizer accurate size statistics and column pruning for downstream queries.
"""

import tempfile
from collections.abc import Callable, Iterable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar, copy_context
from functools import wraps

from pyspark.sql import Column, DataFrame, Observation, SparkSession

from cleanmart.runtime.files import OwnFolder

CHECKPOINT_SETTING = "spark.checkpoint.dir"
SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

# Writer options for large tables of records. Parquet v2 delta-encodes ids and timestamps.
COMPACT_PARQUET = {"compression": "zstd", "parquet.writer.version": "v2"}

_temporary_stages: ContextVar[list[OwnFolder]] = ContextVar("temporary_stages")


def shared_folder(spark: SparkSession) -> str:
    """The folder named by `spark.checkpoint.dir`. Only a local session may leave it unset."""
    sc = spark.sparkContext
    checkpoint_dir = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
    if checkpoint_dir:
        return checkpoint_dir
    if sc.master.partition("[")[0] != "local":
        raise RuntimeError(
            f"Set {CHECKPOINT_SETTING} to a folder that every executor can reach"
        )
    temp_folder = OwnFolder(spark, f"file:{tempfile.gettempdir()}", "cleanmart")
    temp_folder.remove_on_exit()
    sc.setCheckpointDir(temp_folder.path)
    return sc.getCheckpointDir()


def scratch_folder(spark: SparkSession, purpose: str) -> OwnFolder:
    """Return a new shared scratch folder that is deleted no later than application exit."""
    folder = OwnFolder(spark, shared_folder(spark), f"cleanmart-{purpose}")
    folder.remove_on_exit()
    return folder


def stage(
    rows: DataFrame, reader: SparkSession | None = None, **options: str
) -> DataFrame:
    """Materialize `rows` to Parquet and read them back with `reader` or their own session.

    The table is deleted when the enclosing `temporary_stages` block exits, or at application exit
    if there is none. `options` are passed to the Parquet writer.
    """
    spark = reader or rows.sparkSession
    folder = scratch_folder(spark, "stage")
    _temporary_stages.get([]).append(folder)
    rows.write.mode("append").options(**options).parquet(folder.path)
    return spark.read.schema(rows.schema).parquet(folder.path)


def stage_and_count(
    rows: DataFrame, metrics: Iterable[Column], **options: str
) -> tuple[DataFrame, dict[str, int]]:
    """Like `stage`, but also return the named aggregate `metrics` observed during the write.

    The metrics are exact because Spark counts each write task once, even if it is rerun.
    """
    observation = Observation()
    staged_df = stage(rows.observe(observation, *metrics), **options)
    return staged_df, observation.get


@contextmanager
def temporary_stages() -> Iterator[None]:
    """Delete the tables staged in this block or decorated function when it exits.

    Any results derived from them must be written or collected before then.
    """
    folders: list[OwnFolder] = []
    token = _temporary_stages.set(folders)
    try:
        yield
    finally:
        _temporary_stages.reset(token)
        for folder in folders:
            folder.remove()


def staged_result[**Options](
    compute: Callable[Options, DataFrame],
) -> Callable[Options, DataFrame]:
    """Stage the decorated function's result and delete its intermediate staged tables."""

    @wraps(compute)
    def wrapper(*args: Options.args, **options: Options.kwargs) -> DataFrame:
        caller_context = copy_context()
        with temporary_stages():
            return caller_context.run(stage, compute(*args, **options))

    return wrapper


@contextmanager
def short_lived_shuffles(spark: SparkSession) -> Iterator[None]:
    """Enable shuffle file cleanup as soon as each action in this block completes.

    The files would otherwise remain until the next garbage collection, even though a staged table
    never needs them again.
    """
    previous_value = spark.conf.get(SHUFFLE_CLEANUP_SETTING)
    spark.conf.set(SHUFFLE_CLEANUP_SETTING, "true")
    try:
        yield
    finally:
        spark.conf.set(SHUFFLE_CLEANUP_SETTING, previous_value)
