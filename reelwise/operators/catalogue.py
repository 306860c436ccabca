"""Genre and title transformations for a catalogue that may have several rows per movie."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    count,
    explode,
    greatest,
    lit,
    max_by,
    struct,
)

from reelwise.functions.text import split_genres, trimmed
from reelwise.operators.joins import lookup_join
from reelwise.operators.per_user import Spread


def genre_rows(movies: DataFrame) -> DataFrame:
    """Explode to ``movie_id`` and ``genre`` rows, preserving case, duplicates and empty tokens."""
    return _explode_tokens(movies, split_genres("genres"))


def movie_genres(movies: DataFrame) -> DataFrame:
    """Return each movie's distinct genres across all its rows."""
    return genre_rows(movies).distinct()


def count_genre_mentions(movies: DataFrame) -> DataFrame:
    """Count the occurrences of each genre per movie in the catalogue, as ``mentions``.

    A rating counts once per mention. Weighting by ``mentions`` gives the same counts as a join
    with `genre_rows`, without fanning out a popular movie's ratings over its duplicate rows.
    """
    return (
        genre_rows(movies)
        .groupBy("movie_id", "genre")
        .agg(count("*").alias("mentions"))
    )


def mentions_with_overall(movies: DataFrame) -> DataFrame:
    """Return `count_genre_mentions` plus a null-genre row with one mention for each movie in it."""
    exploded = _explode_tokens(movies, array_append(split_genres("genres"), lit(None)))
    mentions = greatest(count("genre"), lit(1))
    return exploded.groupBy("movie_id", "genre").agg(mentions.alias("mentions"))


def ratings_by_genre(
    ratings: DataFrame, movies: DataFrame, spread: Spread | None = None
) -> DataFrame:
    """Return one row per rating and ``genre``, with ``mentions``. Unmatched movies are dropped.

    If ``spread`` is given, the rows are partitioned for its per-user sums.
    """
    genres = count_genre_mentions(movies)
    return (
        spread.expanded(ratings, genres)
        if spread
        else lookup_join(ratings, genres, "movie_id")
    )


def max_title_per_movie(movies: DataFrame) -> DataFrame:
    """Return one title per movie, taking the maximum because a stored catalogue is unordered."""
    return movies.groupBy("movie_id").agg(F.max("title").alias("title"))


def deduplicate_movies(movies: DataFrame) -> DataFrame:
    """Deduplicate an exported catalogue, keeping the last line for each movie."""
    last_record = max_by(struct("title", "genres"), "line_id")
    return (
        movies.groupBy("movie_id")
        .agg(last_record.alias("last"))
        .select("movie_id", "last.*")
    )


def with_titles(df: DataFrame, titles: DataFrame) -> DataFrame:
    """Left join ``title`` from a table with one row per movie. Unmatched movies get null."""
    return lookup_join(df, titles.select("movie_id", "title"), "movie_id", "left")


def _explode_tokens(movies: DataFrame, tokens: Column) -> DataFrame:
    exploded = movies.select("movie_id", explode(tokens).alias("token"))
    return exploded.select("movie_id", trimmed("token").alias("genre"))
