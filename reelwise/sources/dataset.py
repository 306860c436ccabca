"""Readers for the Parquet tables in a data directory, each stored as ``<name>.parquet``."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col

from reelwise.functions.numeric import is_finite
from reelwise.sources import schemas


def table_path(data_dir: str, name: str) -> str:
    """Return the path of a table, which may be a single file or a directory."""
    return f"{data_dir}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a raw table with its declared schema, including invalid rows."""
    return spark.read.schema(schemas.TABLES[name]).parquet(table_path(data_dir, name))


def is_usable() -> Column:
    """Return a predicate for rating rows with no null, NaN or infinity. Never evaluates to null."""
    return (
        col("user_id").isNotNull()
        & col("movie_id").isNotNull()
        & col("ts").isNotNull()
        & col("rating").isNotNull()
        & is_finite("rating")
    )


def is_seen() -> Column:
    """Return a predicate for positive profile ratings; 0 or less marks a movie as unseen."""
    return col("rating") > 0


def load_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load valid rows from the ratings archive, without deduplication or range checks."""
    return read_table(spark, data_dir, "ratings").filter(is_usable())


def load_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load valid ratings that arrived after the archive, projected to the archive schema."""
    feed = read_table(spark, data_dir, "rating_feed")
    return feed.filter(is_usable()).select(*schemas.RATING.names)


def load_movies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the movie catalogue, which may contain multiple rows per movie."""
    return read_table(spark, data_dir, "movies")


def load_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load valid ratings from users requesting recommendations, excluding unseen movies."""
    return read_table(spark, data_dir, "profiles").filter(is_usable() & is_seen())
