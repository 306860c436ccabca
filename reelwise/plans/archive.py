"""Jobs that profile, audit and reshape the ratings archive."""

from pyspark.sql import DataFrame, SparkSession

from reelwise.functions.epoch import fold_of
from reelwise.operators import (
    baselines,
    histories,
    leaderboards,
    lookalikes,
    matrix,
    statistics,
)
from reelwise.sources.dataset import load_movies, load_ratings, read_table
from reelwise.sources.tables import overwrite_table
from reelwise.sources.workspace import output_folder


def rating_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rating matrix's valid and skipped rows, users, movies and non-empty cells."""
    return statistics.matrix_size(read_table(spark, data_dir, "ratings"))


def timestamp_bucket(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the ratings in ten folds by the timestamp's last digit, and return per-fold stats."""
    bucketed = load_ratings(spark, data_dir).withColumn("bucket", fold_of("ts"))
    stored = overwrite_table(
        bucketed, output_folder(spark, output_dir, "folds"), partition_by=["bucket"]
    )
    return statistics.describe_groups(stored, "bucket")


def user_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each user's rating count, sum and rounded mean, including uncatalogued movies."""
    return leaderboards.user_activity(load_ratings(spark, data_dir))


def movie_rating_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute counts, mean, standard deviation and exact median for every movie, rated or not."""
    return statistics.movie_statistics(
        load_ratings(spark, data_dir), load_movies(spark, data_dir)
    )


def ratings_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count data quality issues in the ratings and catalogue that silently affect other jobs."""
    return statistics.audit(
        read_table(spark, data_dir, "ratings"), load_movies(spark, data_dir)
    )


def rating_bursts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect daily spikes in each movie's ratings, and count the single-movie accounts involved."""
    return statistics.detect_bursts(load_ratings(spark, data_dir))


def approx_lookalike_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find pairs of users who rated nearly the same movies, which inflates similarity scores."""
    return lookalikes.find_similar_user_pairs(load_ratings(spark, data_dir))


def user_histories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Collect the full rating history of each user with more than one rating."""
    return histories.rating_lists(load_ratings(spark, data_dir))


def user_history_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Paginate each user's distinct ratings, newest first, at 100 per page to bound row size."""
    return histories.rating_pages(load_ratings(spark, data_dir))


def sample_user_histories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return an unbiased, deterministic sample of at most 20 ratings per user."""
    return histories.sample_per_user(load_ratings(spark, data_dir))


def rating_biases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a baseline model that separates movie bias from user bias."""
    return baselines.fit_baseline(
        matrix.materialize_latest_ratings(load_ratings(spark, data_dir))
    ).as_table()


def robust_movie_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute manipulation-resistant movie means by down-weighting users far from the consensus."""
    return baselines.robust_means(
        matrix.materialize_latest_ratings(load_ratings(spark, data_dir))
    )
