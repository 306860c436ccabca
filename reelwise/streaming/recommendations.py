"""Similarities and recommendations updated incrementally from the rating feed."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, inline, lit

from reelwise.incremental.similarities import StoredSimilarities
from reelwise.operators import matrix, neighbours, recommender
from reelwise.operators.ranking import collect_ranked
from reelwise.sources.dataset import is_seen
from reelwise.sources.tables import Table
from reelwise.sources.workspace import materialize, scratch_scope
from reelwise.streaming.job import TableJob

_ARCHIVE = "archive"


class LiveSimilarities(TableJob):
    """An item-to-item similarity model built only from the feed.

    A stream-stream join would keep all of a user's ratings in one state partition. Merging each
    batch into a stored model distributes a long rating history across tasks instead.
    """

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self._model = StoredSimilarities(spark, folder)

    def read(self) -> DataFrame:
        return self._model.read()

    def _changes(self, stream: DataFrame) -> DataFrame:
        return stream.select(*matrix.CELL_KEYS, "rating")

    def _apply(self, changes: DataFrame, batch: str) -> None:
        self._model.apply(changes, batch)


class LiveRecommendations(TableJob):
    """Top ``n`` recommendations from each active user's feed ratings, refreshed when they rate."""

    def __init__(
        self, spark: SparkSession, folder: str, n: int = recommender.DEFAULT_TOP_N
    ):
        super().__init__(spark, folder)
        self._n = n
        self._archive = Table(
            spark,
            f"{folder}/archive",
            matrix.SUMMED_CELLS_SCHEMA,
            order=matrix.CELL_KEYS,
        )
        self._neighbours = Table(spark, f"{folder}/neighbours", order=["movie_a"])
        self._tastes = Table(
            spark,
            f"{folder}/tastes",
            matrix.SUMMED_CELLS_SCHEMA,
            order=matrix.CELL_KEYS,
        )
        self._lists = Table(
            spark,
            f"{folder}/lists",
            "user_id long, movies array<struct<rank: int, movie_id: long, score: double>>",
            key=["user_id"],
        )

    def learn(self, archive: DataFrame) -> None:
        """Store the archive's neighbour lists and viewing history, unless already stored."""
        if _ARCHIVE not in self._neighbours.batches():
            self._archive.replace(matrix.aggregate_cells(archive), _ARCHIVE)
            with scratch_scope(self.spark):
                self._neighbours.replace(
                    neighbours.nearest_lists(self._archive.read()), _ARCHIVE
                )

    def read(self) -> DataFrame:
        return self._lists.read().select("user_id", inline("movies"))

    def _changes(self, stream: DataFrame) -> DataFrame:
        return stream.filter(is_seen()).select(*matrix.CELL_KEYS, "rating")

    def _apply(self, changes: DataFrame, batch: str) -> None:
        self._tastes.add(matrix.aggregate_cells(changes), batch)
        users = materialize(changes.select("user_id").distinct())
        zero_weights = {"n": lit(0), "total": lit(0.0)}
        archived = self._archive.read(matching=users).withColumns(zero_weights)
        profiles = materialize(
            self._tastes.read(matching=users).union(archived).drop("squares")
        )
        rated_movies = profiles.select(col("movie_id").alias("movie_a")).distinct()
        neighbour_lists = materialize(self._neighbours.read(rated_movies))

        def recommend_for_users(predicate: Column) -> DataFrame:
            top_n = recommender.recommend_from_lists(
                neighbour_lists, profiles.filter(predicate), self._n
            )
            return top_n.groupBy("user_id").agg(
                collect_ranked("movie_id", "score").alias("movies")
            )

        recommendations = neighbours.in_user_waves(profiles, recommend_for_users)
        # Left join so users with no recommendations left still get a row that clears their old list.
        self._lists.add(users.join(recommendations, "user_id", "left"), batch)
        self._tastes.compact()
        self._lists.compact()
