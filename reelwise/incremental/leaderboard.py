"""Genre leaderboard with user totals, maintained incrementally from persisted counts."""

from math import ceil

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, lit

from reelwise.operators import leaderboards
from reelwise.operators.joins import ROWS_PER_TASK
from reelwise.operators.ranking import top_k
from reelwise.sources.tables import Table
from reelwise.sources.workspace import materialize, scratch_scope

_ENTRY_KEYS = ["genre", "user_id"]
_COUNTS_SCHEMA = "genre string, user_id long, genre_count long"
_BOARD_SCHEMA = (
    "genre string, rank int, user_id long, genre_count long, total_count long,"
    " added_count long, previous_rank int"
)


class StoredLeaderboard:
    """Persisted per-batch counts and the leaderboard as of the latest batch.

    Counts never decrease, so a user who is neither on the leaderboard nor in a batch cannot enter
    it with that batch. A refresh ranks only current entries and the batch's users, and still
    matches a full recomputation.
    """

    def __init__(
        self, spark: SparkSession, path: str, k: int = leaderboards.DEFAULT_TOP_K
    ):
        self._counts = Table(spark, f"{path}/counts", _COUNTS_SCHEMA, order=["user_id"])
        self._board = Table(spark, f"{path}/board", _BOARD_SCHEMA)
        self._k = k

    def apply(self, ratings: DataFrame, movies: DataFrame, batch: str) -> None:
        """Aggregate a batch of ratings and refresh the leaderboard."""
        if batch not in self._counts.batches():
            with scratch_scope(self._counts.spark):
                activity = leaderboards.aggregate_activity(ratings, movies)
                counts = materialize(activity.drop("genre_sum"))
                num_partitions = ceil(counts.count() / ROWS_PER_TASK) or 1
                self._counts.add(
                    [counts.repartitionByRange(num_partitions, "user_id")], batch
                )
        for pending_batch in self._counts.batches_after(self.batches()):
            with scratch_scope(self._board.spark):
                self._board.replace(self._board_after(pending_batch), pending_batch)
        self._counts.compact()

    def batches(self) -> list[str]:
        """Return the names of the batches applied to the leaderboard."""
        return self._board.batches()

    def read(self) -> DataFrame:
        """Return the leaderboard with ``previous_rank`` and the latest batch's ``added_count``."""
        return self._board.read()

    def _board_after(self, batch: str) -> DataFrame:
        added = self._counts.read_batch(batch).withColumn(
            "added_count", col("genre_count")
        )
        previous = self._board.read().select(
            *_ENTRY_KEYS, col("rank").alias("previous_rank")
        )
        candidate_users = (
            added.select("user_id").union(previous.select("user_id")).distinct()
        )
        prior_counts = self._counts.read(matching=candidate_users, before=batch)
        counts = added.unionByName(
            materialize(prior_counts).withColumn("added_count", lit(0))
        )
        totals = (
            counts.repartition(ceil(counts.count() / ROWS_PER_TASK) or 1, "user_id")
            .groupBy(*_ENTRY_KEYS)
            .agg(*(F.sum(name).alias(name) for name in ("genre_count", "added_count")))
            .withColumn("total_count", leaderboards.overall_value("genre_count"))
            .filter(col("genre").isNotNull())
        )
        order_by = [desc("genre_count"), desc("total_count"), "user_id"]
        board = top_k(totals, ["genre"], order_by, self._k).join(
            previous, _ENTRY_KEYS, "left"
        )
        return board.select(
            "genre",
            "rank",
            "user_id",
            "genre_count",
            "total_count",
            "added_count",
            "previous_rank",
        )
