"""Incrementally maintained table of the latest rating per user and movie."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, struct, when

from reelwise.operators import matrix
from reelwise.operators.matrix import CELL_KEYS
from reelwise.sources.tables import Table
from reelwise.sources.workspace import materialize

_SCHEMA = "user_id long, movie_id long, rating double, ts long, status string"


class CurrentRatings:
    """Persisted ratings with one row per user and movie.

    ``status`` is 'kept', 'updated' or 'inserted', relative to the archive.
    """

    def __init__(self, spark: SparkSession, path: str):
        self._table = Table(spark, path, _SCHEMA, key=CELL_KEYS)

    def load(self, archive: DataFrame, batch: str) -> None:
        """Initialise the table with the latest ratings in the archive."""
        latest = matrix.get_latest_ratings(archive)
        self._table.replace(latest.withColumn("status", lit("kept")), batch)

    def merge(self, ratings: DataFrame, batch: str) -> None:
        """Upsert only rows with a new key or a greater ``(ts, rating)`` than the stored row."""
        incoming = materialize(matrix.get_latest_ratings(ratings))
        version = struct("ts", "rating")
        existing = self._table.read(matching=incoming.select(*CELL_KEYS)).select(
            *CELL_KEYS,
            version.alias("stored"),
            (col("status") != "inserted").alias("in_archive")
        )
        upserts = incoming.join(existing, CELL_KEYS, "left").filter(
            col("stored").isNull() | (version > col("stored"))
        )
        status = when(col("in_archive"), "updated").otherwise("inserted")
        self._table.add(
            upserts.select(*incoming.columns, status.alias("status")), batch
        )
        self._table.compact()

    def batches(self) -> list[str]:
        """Return the names of the batches applied to the table."""
        return self._table.batches()

    def read(self) -> DataFrame:
        """Return the table as of the last completed merge."""
        return self._table.read()
