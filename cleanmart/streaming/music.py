"""Streaming loads that incrementally update listen counts."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cleanmart.music.plays import listens_per_genre, listens_per_month
from cleanmart.sources.store import Store
from cleanmart.streaming.base import SMALL_PARTITION_COUNT, StreamingLoad
from cleanmart.streaming.sinks import MergeOnReadTable


class MonthlyListens(StreamingLoad):
    """Counts plays per calendar month. Each micro-batch emits only the months it updated."""

    name = "monthly_listens"
    input_schemas = ("song_id bigint, listen_time timestamp_ntz",)
    state_partitions = SMALL_PARTITION_COUNT

    def __init__(self, store: Store):
        super().__init__(store)
        table = store.table(self.name)
        schema = "year_month string, total_listens bigint"
        # Running totals increase monotonically, so the maximum is the latest value.
        self.totals = MergeOnReadTable(table, schema, ["year_month"], F.max, small=True)

    def changes(self, listens_df: DataFrame) -> DataFrame:
        return listens_per_month(listens_df)

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        self.totals.add(batch_df, batch_id)

    def result(self) -> DataFrame:
        return self.totals.read()


class GenreRegionListens(StreamingLoad):
    """Counts plays per genre and region, looking up genres in a static song catalogue.

    Each micro-batch is pre-aggregated by song before the join, then added to the totals. Joining
    the raw stream would cause skew by sending every play of a popular song to the same task.
    """

    name = "genre_region_listens"
    input_schemas = ("song_id bigint, region string",)
    stages_batches = False

    def __init__(self, store: Store, songs: DataFrame):
        super().__init__(store)
        self.songs = songs
        schema = "genre string, region string, total_listens bigint"
        keys = ["genre", "region"]
        self.totals = MergeOnReadTable(
            store.table(self.name), schema, keys, F.sum, small=True
        )

    def changes(self, listens_df: DataFrame) -> DataFrame:
        return listens_df.select("song_id", "region")

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        self.totals.add(
            listens_per_genre(batch_df, self.songs, F.col("region")), batch_id
        )

    def result(self) -> DataFrame:
        return self.totals.read()
