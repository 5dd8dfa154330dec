"""Base class for streaming loads: query startup, checkpoint recovery and micro-batch handling."""

from abc import ABC, abstractmethod
from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from cleanmart.runtime.scratch import stage, temporary_stages
from cleanmart.runtime.session import task_slots
from cleanmart.sources.landing import MAX_FILE_AGE
from cleanmart.sources.store import Store

SHUFFLE_PARTITIONS_SETTING = "spark.sql.shuffle.partitions"

# For state keyed by day or month. Each partition writes a file in every micro-batch.
SMALL_PARTITION_COUNT = 4

# For state keyed by ID, which may not fit in executor memory.
ROCKSDB_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


class StreamingLoad(ABC):
    """A streaming query whose micro-batches update the tables of a store.

    The checkpoint is also kept in the store, so starting a load on the same store resumes it.
    """

    name: str

    # The schema of each input stream.
    input_schemas: Sequence[str]

    # Spark settings to apply unless already set on the session.
    default_settings: Mapping[str, str] = {}

    # The state partition count is fixed by the checkpoint, and AQE can't change it. Defaults to
    # the session's shuffle partition count if set, otherwise the number of task slots.
    state_partitions: int | None = None

    # Staging a batch commits the query's state even when a replayed batch writes nothing, and lets
    # `apply` read it multiple times. Stateless loads that read each batch once can disable it.
    stages_batches = True

    def __init__(self, store: Store):
        self.store = store

    @property
    def checkpoint(self) -> str:
        return f"{self.store.path}/_checkpoints/{self.name}"

    @abstractmethod
    def changes(self, *streams: DataFrame) -> DataFrame:
        """Build the streaming DataFrame, which is written in update output mode."""

    @abstractmethod
    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        """Write one micro-batch of changes. The last batch may be replayed after a restart."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the stored result of the micro-batches processed so far."""

    def watch(
        self, path: str, files_per_batch: int = 1_000, input_index: int = 0
    ) -> DataFrame:
        """Create one of the load's input streams from a directory of incoming Parquet files."""
        schema = self.input_schemas[input_index]
        return watch_folder(self.store.spark, path, schema, files_per_batch)

    def start(self, *streams: DataFrame, every: str | None = None) -> StreamingQuery:
        """Start the query with a trigger interval like `"1 minute"`, or `availableNow` if unset."""
        spark = self.store.spark

        @temporary_stages()
        def process_batch(batch_df: DataFrame, batch_id: int) -> None:
            self.apply(
                stage(batch_df, spark) if self.stages_batches else batch_df, batch_id
            )

        trigger = {"processingTime": every} if every else {"availableNow": True}
        writer = (
            self.changes(*streams).writeStream.outputMode("update").trigger(**trigger)
        )
        partitions = (
            self.state_partitions
            or spark.conf.get(SHUFFLE_PARTITIONS_SETTING, None)
            or task_slots(spark)
        )
        with _temporary_settings(
            spark,
            {**self._open_settings(), SHUFFLE_PARTITIONS_SETTING: str(partitions)},
        ):
            return writer.foreachBatch(process_batch).start(
                checkpointLocation=self.checkpoint
            )

    def catch_up(self, *streams: DataFrame) -> DataFrame:
        """Process all available data, then return the result."""
        with _temporary_settings(self.store.spark, self._open_settings()):
            self.start(*streams).awaitTermination()
        return self.result()

    def _open_settings(self) -> dict[str, str]:
        """Return the `default_settings` that are not already set on the session."""
        conf = self.store.spark.conf
        defaults = self.default_settings
        return {
            key: value for key, value in defaults.items() if conf.get(key, None) is None
        }


def watch_folder(
    spark: SparkSession,
    path: str,
    schema: StructType | str,
    files_per_batch: int,
    **options,
) -> DataFrame:
    """Stream existing and new Parquet files from a directory, regardless of file age."""
    reader = spark.readStream.schema(schema).option("maxFileAge", MAX_FILE_AGE)
    return reader.options(maxFilesPerTrigger=files_per_batch, **options).parquet(path)


@contextmanager
def _temporary_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Override Spark settings within a `with` block. Streams started in it keep their own copy."""
    original_settings = {key: spark.conf.get(key, None) for key in settings}
    for key, value in settings.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_settings.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)
