"""Streaming counts and top-k rankings.

Running totals are kept in Spark's state store, so a batch's cost depends only on the groups it
updates.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, desc, explode, lit, sequence

from reelwise.functions.epoch import DAY, HOUR, period_start
from reelwise.functions.numeric import rounded_mean, weighted_mean
from reelwise.operators import catalogue, leaderboards
from reelwise.operators.joins import stream_lookup_join
from reelwise.operators.ranking import top_k
from reelwise.sources.tables import Table
from reelwise.streaming.feed import is_late
from reelwise.streaming.job import TableJob


class GenreLeaders(TableJob):
    """Each genre's most active users in the feed, with their mean rating in the genre."""

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        movies: DataFrame,
        k: int = leaderboards.DEFAULT_TOP_K,
    ):
        super().__init__(spark, folder)
        self._movies = movies
        self._k = k
        self._board = Table(
            spark,
            f"{folder}/board",
            "genre string, rank int, user_id long, genre_count long, genre_avg double",
        )

    def read(self) -> DataFrame:
        return self._board.read()

    def _changes(self, stream: DataFrame) -> DataFrame:
        return (
            _with_genres(stream, self._movies)
            .groupBy("genre", "user_id")
            .agg(*leaderboards.genre_aggregates())
            .withColumn("genre_avg", rounded_mean("genre_sum", "genre_count"))
            .drop("genre_sum")
        )

    def _apply(self, changes: DataFrame, batch: str) -> None:
        candidates = _top_k_candidates(
            self._board.read(), changes, ["genre", "user_id"]
        )
        self._board.replace(
            leaderboards.rank_users(candidates, "genre_avg", self._k), batch
        )


class GenreHours(TableJob):
    """The count and mean of on-time ratings per genre and event-time hour."""

    def __init__(self, spark: SparkSession, folder: str, movies: DataFrame):
        super().__init__(spark, folder)
        self._movies = movies
        self._hours = Table(
            spark,
            f"{folder}/hours",
            "genre string, hour_start long, rating_count long, mean_rating double",
            key=["genre", "hour_start"],
        )

    def read(self) -> DataFrame:
        return self._hours.read()

    def _changes(self, stream: DataFrame) -> DataFrame:
        return (
            _with_genres(stream.filter(~is_late()), self._movies)
            .groupBy("genre", period_start(col("ts"), HOUR).alias("hour_start"))
            .agg(
                F.sum("mentions").alias("rating_count"),
                weighted_mean("rating", "mentions").alias("mean_rating"),
            )
        )

    def _apply(self, changes: DataFrame, batch: str) -> None:
        self._hours.add(changes, batch)
        self._hours.compact()


class TrendingMovies(TableJob):
    """The ``k`` most rated movies per sliding window. ``length`` and ``slide`` are in seconds."""

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        k: int = 5,
        length: int = DAY,
        slide: int = 6 * HOUR,
    ):
        if length % slide:
            raise ValueError("A window's length must be a multiple of its slide.")
        super().__init__(spark, folder)
        self._k = k
        self._length = length
        self._slide = slide
        self._lists = Table(
            spark,
            f"{folder}/lists",
            "window_start long, rank int, movie_id long, rating_count long, mean_rating double",
            key=["window_start", "rank"],
        )

    def read(self) -> DataFrame:
        return self._lists.read()

    def _changes(self, stream: DataFrame) -> DataFrame:
        latest = period_start(col("ts"), self._slide)
        starts = sequence(
            latest - (self._length - self._slide), latest, lit(self._slide)
        )
        return (
            stream.filter(~is_late())
            .withColumn("window_start", explode(starts))
            .groupBy("window_start", "movie_id")
            .agg(count("*").alias("rating_count"), avg("rating").alias("mean_rating"))
        )

    def _apply(self, changes: DataFrame, batch: str) -> None:
        previous = self._lists.read(matching=changes.select("window_start").distinct())
        candidates = _top_k_candidates(previous, changes, ["window_start", "movie_id"])
        ranked = top_k(
            candidates, ["window_start"], [desc("rating_count"), "movie_id"], self._k
        )
        self._lists.add(ranked, batch)
        self._lists.compact()


def _top_k_candidates(
    previous: DataFrame, changes: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Upsert the changed rows into the previous top k.

    Counts only increase, so no other row can enter the new top k.
    """
    unchanged = previous.drop("rank").join(changes, list(keys), "left_anti")
    return changes.unionByName(unchanged)


def _with_genres(stream: DataFrame, movies: DataFrame) -> DataFrame:
    return stream_lookup_join(
        stream, catalogue.count_genre_mentions(movies), "movie_id"
    )
