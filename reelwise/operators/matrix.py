"""Views of the ratings as a sparse user-by-movie matrix, with one row per non-empty cell.

A user may have rated a movie several times. Each view resolves duplicates in its own way, using a
partial aggregation so that each task shuffles only one row per cell.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc

from reelwise.functions.epoch import fold_of
from reelwise.operators.ranking import top_k
from reelwise.sources.workspace import materialize

CELL_KEYS = ["user_id", "movie_id"]
SUMMED_CELLS_SCHEMA = (
    "user_id long, movie_id long, n long, total double, squares double"
)

# Evaluation holds out the ratings whose timestamp ends in one of these digits.
VALIDATION_FOLDS = (6, 7)
TEST_FOLDS = (8, 9)


def rated_cells(ratings: DataFrame) -> DataFrame:
    """Return the distinct (user, movie) pairs, ignoring rating values."""
    return ratings.select(*CELL_KEYS).distinct()


def aggregate_cells(ratings: DataFrame) -> DataFrame:
    """Compute each cell's rating count ``n``, sum ``total`` and sum of squares ``squares``."""
    return ratings.groupBy(*CELL_KEYS).agg(
        count("*").alias("n"),
        F.sum("rating").alias("total"),
        F.sum(col("rating") * col("rating")).alias("squares"),
    )


def ratings_to_cells(ratings: DataFrame) -> DataFrame:
    """Project each rating to the aggregated cell schema, without a shuffle."""
    sums = ["1L AS n", "rating AS total", "rating * rating AS squares"]
    return ratings.selectExpr(*CELL_KEYS, *sums)


def merge_cells(cells: DataFrame) -> DataFrame:
    """Merge the `aggregate_cells` output of several batches."""
    sums = [F.sum(name).alias(name) for name in ("n", "total", "squares")]
    return cells.groupBy(*CELL_KEYS).agg(*sums)


def get_latest_ratings(ratings: DataFrame) -> DataFrame:
    """Return the latest rating per user and movie, breaking timestamp ties by highest rating."""
    latest = top_k(
        ratings.select(*CELL_KEYS, "rating", "ts"),
        CELL_KEYS,
        [desc("ts"), desc("rating")],
        1,
    )
    return latest.drop("rank")


def materialize_latest_ratings(ratings: DataFrame) -> DataFrame:
    """Materialize each cell's latest ``rating`` for repeated reads."""
    return materialize(get_latest_ratings(ratings).drop("ts"))


def holdout_split(ratings: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split the latest ratings into training and test sets by timestamp fold."""
    latest = materialize(get_latest_ratings(ratings))
    is_test = fold_of("ts").isin(*TEST_FOLDS)
    return latest.filter(~is_test), latest.filter(is_test)


def audience_sizes(cells: DataFrame) -> DataFrame:
    """Count the cells per movie, as ``audience``."""
    return cells.groupBy("movie_id").agg(count("*").alias("audience"))


def history_lengths(cells: DataFrame) -> DataFrame:
    """Count the cells per user, as ``movie_count``."""
    return cells.groupBy("user_id").agg(count("*").alias("movie_count"))
