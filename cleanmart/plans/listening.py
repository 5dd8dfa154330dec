"""Listening log reports. Duplicate rows count as separate plays; strings are compared exactly."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cleanmart.music import plays
from cleanmart.operators.frames import union_all
from cleanmart.operators.ranking import descending_order, top_n_per_group
from cleanmart.operators.skew import hot_keys, lookup_join
from cleanmart.runtime.scratch import stage
from cleanmart.sources.inputs import Inputs, read_input, read_inputs


def monthly_listens(spark: SparkSession, data: Inputs) -> DataFrame:
    """Count plays per calendar month. Plays without a timestamp form a separate group.

    Log rows without a song are excluded; songs missing from the catalogue are included.
    """
    return plays.listens_per_month(read_input(spark, data, "listening_logs"))


def genre_region_listens(spark: SparkSession, data: Inputs) -> DataFrame:
    """Count plays per genre and region. A song with multiple genres is counted in each.

    The totals can therefore exceed the number of plays. Songs without a genre are excluded, and
    plays without a region form a separate group.
    """
    logs, songs = read_inputs(spark, data, "listening_logs", "songs")
    return plays.listens_per_genre(logs, songs, F.col("region"))


def hit_songs(spark: SparkSession, data: Inputs, fraction: float = 0.2) -> DataFrame:
    """Return the songs in the top `fraction` by play count, including ties.

    `pct_rank` is the fraction of other logged songs with more plays. Songs that never appear in
    the log are not ranked.
    """
    return plays.top_songs(read_input(spark, data, "listening_logs"), fraction)


def top_album_in_genre(
    spark: SparkSession, data: Inputs, genre: str = "Rock", limit: int = 1
) -> DataFrame:
    """Return the album with the most plays of songs in `genre`, along with its main artist.

    Albums are grouped by title and artist name. Ties are broken by title, ascending.
    """
    logs, songs, artists = read_inputs(
        spark, data, "listening_logs", "songs", "artists"
    )
    return (
        plays.album_listens(
            logs, songs.filter(F.array_contains("genres", genre)), artists
        )
        .filter(F.col("genre") == genre)
        .select("album", F.col("artist").alias("name"), "listens")
        .orderBy(descending_order("listens", "album", "name"))
        .limit(limit)
    )


def top_albums_per_genre(
    spark: SparkSession, data: Inputs, limit: int = 5
) -> DataFrame:
    """Return the most played albums per genre, along with their main artists.

    An album's total in a genre includes only plays of its songs in that genre. `place` ranges from
    1 to `limit`, and ties are broken by title, ascending.
    """
    albums = plays.album_listens(
        *read_inputs(spark, data, "listening_logs", "songs", "artists")
    )
    played = albums.filter(F.col("listens") > 0)
    ranked = top_n_per_group(
        played, ["genre"], descending_order("listens", "album", "artist"), limit
    )
    return ranked.select("genre", "place", "album", "artist", "listens")


def top_artist_by_hits(
    spark: SparkSession, data: Inputs, fraction: float = 0.2, limit: int = 1
) -> DataFrame:
    """Return the artist name credited on the most songs in the top `fraction` by play count.

    Hits that are missing from the catalogue, have no credit or credit an unknown artist are grouped
    under a null name, so that catalogue gaps remain visible.
    """
    logs, songs, credits, artists = read_inputs(
        spark, data, "listening_logs", "songs", "song_artists", "artists"
    )
    catalogue = songs.select("song_id", F.lit(True).alias("catalogued"))
    hits = stage(plays.top_songs(logs, fraction).join(catalogue, "song_id", "left"))
    hit_credits = lookup_join(
        credits, hits.filter("catalogued").select("song_id"), "song_id", "semi"
    )
    hit_artists = lookup_join(
        hit_credits, artists, "artist_id", hot=hot_keys(credits, "artist_id")
    )
    uncredited_hits = hits.join(
        hit_credits.select("song_id").distinct(), "song_id", "anti"
    )
    return (
        union_all([hit_artists, uncredited_hits])
        .groupBy(F.col("name").alias("artist"))
        .agg(F.count_distinct("song_id").alias("top_songs"))
        .orderBy(descending_order("top_songs", "artist"))
        .limit(limit)
    )


def top_collab_album(spark: SparkSession, data: Inputs, limit: int = 1) -> DataFrame:
    """Return the album with the most multi-artist songs, along with its main artist.

    Duplicate credits are counted once, and albums with an unknown main artist are excluded.
    """
    songs, credits, artists = read_inputs(
        spark, data, "songs", "song_artists", "artists"
    )
    has_multiple_artists = (F.min("artist_id") < F.max("artist_id")).alias(
        "several_artists"
    )
    collaborations = (
        credits.groupBy("song_id").agg(has_multiple_artists).filter("several_artists")
    )
    return (
        plays.with_main_artist(
            songs.join(collaborations, "song_id"), songs, artists, "inner"
        )
        .groupBy(F.col("album_title").alias("album"), "artist")
        .agg(F.count("*").alias("collab_count"))
        .orderBy(descending_order("collab_count", "album", "artist"))
        .limit(limit)
    )
