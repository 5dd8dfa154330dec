"""Play log aggregations shared by the reports, forecasts and streaming loads.

The log is always pre-aggregated by song before it is joined to the catalogue. A popular song thus
contributes only a few rows to each join, and genres are exploded over counts rather than raw plays.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cleanmart.functions.dates import month_key, month_label
from cleanmart.operators.ranking import rank_by_count
from cleanmart.operators.skew import hot_keys, lookup_join
from cleanmart.runtime.scratch import stage


def plays_per_song(log: DataFrame) -> DataFrame:
    """Return `(song_id, plays)` for every song id in the log, counting non-null `listen_time`."""
    return log.groupBy("song_id").agg(F.count("listen_time").alias("plays"))


def top_songs(log: DataFrame, fraction: float) -> DataFrame:
    """Return the songs whose `pct_rank` by plays is at most `fraction`. Tied songs share a rank."""
    ranked = rank_by_count(stage(plays_per_song(log)), "plays")
    return ranked.filter(
        F.isnotnull("song_id") & (F.col("percent_rank") <= fraction)
    ).select("song_id", "plays", F.col("percent_rank").alias("pct_rank"))


def listens_per_month(log: DataFrame) -> DataFrame:
    """Return `(year_month, total_listens)`, counting rows with a song id. Supports streaming."""
    by_month = log.groupBy(month_key(F.col("listen_time")).alias("month"))
    totals = by_month.agg(F.count("song_id").alias("total_listens"))
    return totals.select(
        month_label(F.col("month")).alias("year_month"), "total_listens"
    )


def listens_per_genre(log: DataFrame, songs: DataFrame, group_col: Column) -> DataFrame:
    """Return `(genre, group_col, total_listens)`. A row counts once per entry in its song's genres."""
    per_song = log.groupBy("song_id", group_col).count()
    group_col_name = per_song.columns[1]
    return (
        per_song.join(songs.select("song_id", "genres"), "song_id")
        .withColumn("genre", F.explode("genres"))
        .dropna(subset="genre")
        .groupBy("genre", group_col_name)
        .agg(F.sum("count").alias("total_listens"))
    )


def with_main_artist(
    df: DataFrame, songs: DataFrame, artists: DataFrame, how: str
) -> DataFrame:
    """Add the `artist` name by joining on `album_artist_id`. `df` should derive from `songs`."""
    artist_names = artists.select("artist_id", "name").toDF("album_artist_id", "artist")
    return lookup_join(
        df, artist_names, "album_artist_id", how, hot_keys(songs, "album_artist_id")
    )


def album_listens(log: DataFrame, songs: DataFrame, artists: DataFrame) -> DataFrame:
    """Return `(genre, album, artist, listens)`. Albums are keyed by title and artist name only."""
    song_plays = songs.join(plays_per_song(log), "song_id")
    return (
        with_main_artist(song_plays, songs, artists, "left")
        .withColumn("genre", F.explode("genres"))
        .dropna(subset="genre")
        .groupBy("genre", F.col("album_title").alias("album"), "artist")
        .agg(F.sum("plays").alias("listens"))
    )
