"""Jobs that compute genre leaderboards and statistics from the typed archive."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, concat, lit, lower, regexp_replace, substring

from reelwise.operators import catalogue, leaderboards, sketches, statistics
from reelwise.sources.dataset import load_feed, load_movies, load_ratings
from reelwise.sources.tables import Table, overwrite_table
from reelwise.sources.workspace import output_folder


def explode_genres(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the catalogue as one row per movie and genre token."""
    movie_genres = catalogue.genre_rows(load_movies(spark, data_dir))
    return overwrite_table(
        movie_genres, output_folder(spark, output_dir, "movie-genres")
    )


def top_users_by_genre(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five users per genre by rating count."""
    return leaderboards.leaderboard(
        load_ratings(spark, data_dir), load_movies(spark, data_dir)
    )


def top_user_per_genre(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the most active user in each genre."""
    ratings = load_ratings(spark, data_dir)
    movies = load_movies(spark, data_dir)
    return leaderboards.leaderboard(ratings, movies, k=1).drop("rank")


def nested_leaderboards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute all four leaderboards in one pass, as a sorted array per leaderboard and genre."""
    ratings = load_ratings(spark, data_dir)
    movies = load_movies(spark, data_dir)
    return leaderboards.all_leaderboards(ratings, movies)


def yearly_genre_leaders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five most active users per genre and year, with their previous year's rank."""
    return leaderboards.yearly_top_users(
        load_ratings(spark, data_dir), load_movies(spark, data_dir)
    )


def top_movies_by_genre(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five movies per genre by mean rating, adjusted for small sample sizes."""
    return leaderboards.top_rated_movies(
        load_ratings(spark, data_dir), load_movies(spark, data_dir)
    )


def genre_year_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each genre's rating and user counts, mean and share, per year and overall."""
    return statistics.genre_period_statistics(
        load_ratings(spark, data_dir), load_movies(spark, data_dir)
    )


def genre_user_stats(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write each user's per-genre and overall statistics, on which all leaderboards are based.

    The table is partitioned so that `read_genre_stats` can prune to a single genre's files.
    """
    ratings = load_ratings(spark, data_dir)
    movies = load_movies(spark, data_dir)
    activity = leaderboards.full_activity(ratings, movies)
    output_path = output_folder(spark, output_dir, "genre-user-stats")
    with_key = activity.withColumn("genre_key", _genre_partition_key(col("genre")))
    return overwrite_table(with_key, output_path, partition_by=["genre_key"]).drop(
        "genre_key"
    )


def read_genre_stats(spark: SparkSession, folder: str, genre: str) -> DataFrame:
    """Read one genre's rows from a table written by `genre_user_stats`."""
    predicate = (col("genre_key") == _genre_partition_key(lit(genre))) & (
        col("genre") == genre
    )
    return Table(spark, folder).read().filter(predicate).drop("genre_key")


def approx_genre_audience(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Estimate distinct users per genre in the archive, feed and union, and write the sketches."""
    archive = load_ratings(spark, data_dir).withColumn("source", lit("archive"))
    feed = load_feed(spark, data_dir).withColumn("source", lit("feed"))
    movies = load_movies(spark, data_dir)
    genre_sketches = sketches.audience_sketches(
        archive.unionByName(feed), movies, by=["source"]
    )
    stored = overwrite_table(
        genre_sketches, output_folder(spark, output_dir, "audience-sketches")
    )
    return sketches.audiences_by_source(stored, ["archive", "feed"])


def approx_genre_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of users shared by each pair of genres."""
    ratings = load_ratings(spark, data_dir)
    movies = load_movies(spark, data_dir)
    return sketches.audience_overlaps(sketches.audience_sketches(ratings, movies))


def approx_activity_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate per-genre percentiles of user activity and mean rating, as leaderboard context."""
    ratings = load_ratings(spark, data_dir)
    movies = load_movies(spark, data_dir)
    return sketches.activity_percentiles(ratings, movies)


def _genre_partition_key(genre: Column) -> Column:
    """Build a partition key from a genre name, which may be empty, too long or unsafe in a path."""
    slug = substring(regexp_replace(lower(genre), "[^a-z0-9]+", "_"), 1, 40)
    return concat(lit("g_"), slug)
