"""Streaming per-user statistics. Each batch rewrites only the affected users."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_union,
    avg,
    col,
    collect_list,
    count,
    count_if,
    explode,
    struct,
    when,
)

from reelwise.functions.epoch import period_number
from reelwise.operators.matrix import CELL_KEYS
from reelwise.sources import schemas
from reelwise.sources.tables import Table
from reelwise.streaming.feed import is_late
from reelwise.streaming.job import TableJob


class UserStatistics(TableJob):
    """Each user's movie count and mean rating, using their latest rating of each movie."""

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self._current = Table(spark, f"{folder}/current", schemas.RATING, key=CELL_KEYS)
        self._users = Table(
            spark,
            f"{folder}/users",
            "user_id long, movie_count long, mean_rating double, last_ts long",
            key=["user_id"],
        )

    def read(self) -> DataFrame:
        return self._users.read()

    def _changes(self, stream: DataFrame) -> DataFrame:
        latest = stream.groupBy(*CELL_KEYS).agg(
            F.max(struct("ts", "rating")).alias("newest")
        )
        return latest.select(*CELL_KEYS, "newest.rating", "newest.ts")

    def _apply(self, changes: DataFrame, batch: str) -> None:
        self._current.add(changes, batch)
        user_ratings = self._current.read(matching=changes.select("user_id").distinct())
        user_stats = user_ratings.groupBy("user_id").agg(
            count("*").alias("movie_count"),
            avg("rating").alias("mean_rating"),
            F.max("ts").alias("last_ts"),
        )
        self._users.add(user_stats, batch)
        self._current.compact()
        self._users.compact()


class RatingSessions(TableJob):
    """Sessionize each user's on-time ratings, splitting on inactivity longer than ``gap`` seconds.

    Spark's ``session_window`` cannot emit updates to open sessions, and sends all of a user's rows
    to one task. This job pre-aggregates rows into time slots of ``gap`` seconds, which cannot
    contain a session boundary. A user then has at most one row per slot, regardless of volume.
    """

    def __init__(self, spark: SparkSession, folder: str, gap: int = 1_800):
        super().__init__(spark, folder)
        self._gap = gap
        self._sessions = Table(
            spark,
            f"{folder}/sessions",
            "user_id long, first_ts long, last_ts long, rating_count long, total double,"
            " superseded boolean",
            key=["user_id", "first_ts"],
            tombstone="superseded",
        )

    def read(self) -> DataFrame:
        mean = col("total") / col("rating_count")
        return self._sessions.read().select(
            "user_id", "first_ts", "last_ts", "rating_count", mean.alias("mean_rating")
        )

    def _changes(self, stream: DataFrame) -> DataFrame:
        return stream.filter(~is_late()).select("user_id", "rating", "ts")

    def _apply(self, changes: DataFrame, batch: str) -> None:
        slots = changes.groupBy(
            "user_id", period_number(col("ts"), self._gap).alias("slot")
        ).agg(
            F.min("ts").alias("first_ts"),
            F.max("ts").alias("last_ts"),
            count("*").alias("rating_count"),
            F.sum("rating").alias("total"),
        )
        stored = self._sessions.read(matching=changes.select("user_id").distinct())
        intervals = slots.unionByName(
            stored.drop("superseded"), allowMissingColumns=True
        )
        self._sessions.add(self._revisions(intervals), batch)
        self._sessions.compact()

    def _revisions(self, intervals: DataFrame) -> DataFrame:
        """Return new and updated sessions, plus tombstones for stored sessions they supersede."""
        user_window = Window.partitionBy("user_id").orderBy("first_ts", "slot")
        preceding_window = user_window.rowsBetween(Window.unboundedPreceding, -1)
        idle_seconds = col("first_ts") - F.max("last_ts").over(preceding_window)
        sessionized = intervals.withColumn(
            "is_cut", idle_seconds > self._gap
        ).withColumn("session", count_if("is_cut").over(user_window))
        stored_start = when(col("slot").isNull(), col("first_ts"))
        sessions = sessionized.groupBy("user_id", "session").agg(
            F.min("first_ts").alias("start"),
            F.max("last_ts").alias("last_ts"),
            F.sum("rating_count").alias("rating_count"),
            F.sum("total").alias("total"),
            count("slot").alias("new_slots"),
            collect_list(stored_start).alias("stored_starts"),
        )
        starts = explode(array_union(array("start"), "stored_starts")).alias("first_ts")
        updates = sessions.filter(col("new_slots") > 0).select(
            "user_id", starts, "last_ts", "rating_count", "total", "start"
        )
        return updates.withColumn("superseded", col("first_ts") != col("start")).drop(
            "start"
        )
