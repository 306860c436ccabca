"""Movie catalogue with one row per movie, upserted from newer exports."""

from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, struct, to_json, when, xxhash64

from reelwise.functions.text import null_if_empty
from reelwise.operators.catalogue import deduplicate_movies
from reelwise.sources.tables import Table

_SCHEMA = "movie_id long, title string, genres string, status string"


class StoredCatalogue:
    """Persisted movie catalogue.

    ``status`` records the effect of the latest export: 'added', 'changed', 'same' or 'absent'.
    """

    def __init__(self, spark: SparkSession, path: str):
        self._table = Table(spark, path, _SCHEMA)

    def load(self, movies: DataFrame, batch: str) -> None:
        """Load the initial catalogue, keeping the maximum ``(title, genres)`` for each movie id."""
        entry = struct(
            *(null_if_empty(name).alias(name) for name in ("title", "genres"))
        )
        deduplicated = movies.groupBy("movie_id").agg(F.max(entry).alias("entry"))
        rows = deduplicated.select("movie_id", "entry.*", lit("added").alias("status"))
        self._table.replace(rows, batch)

    def merge(self, export: DataFrame, batch: str) -> None:
        """Upsert each exported movie's last row, including nulls. Other movies keep their values.

        The merge is skipped only if the previous one had the same ``batch`` name and the same rows.
        """
        digest = export.agg(
            F.sum(xxhash64(to_json(struct("*"))).cast("decimal(38)"))
        ).first()
        applied_batches = self._table.batches()
        signature = f":{batch}:{digest[0]}"
        if applied_batches and applied_batches[-1].endswith(signature):
            return
        entry = struct("title", "genres")
        existing = self._table.read().select("movie_id", entry.alias("old"))
        incoming = deduplicate_movies(export).select("movie_id", entry.alias("new"))
        status = (
            when(col("old").isNull(), "added")
            .when(col("new").isNull(), "absent")
            .when(col("old") == col("new"), "same")
            .otherwise("changed")
        )
        joined = existing.join(incoming, "movie_id", "full")
        merged = joined.withColumn("entry", coalesce("new", "old"))
        rows = merged.select("movie_id", "entry.*", status.alias("status"))
        self._table.replace(rows, f"{uuid4().hex[:8]}{signature}")

    def read(self) -> DataFrame:
        """Return the catalogue as of the last completed merge."""
        return self._table.read()
