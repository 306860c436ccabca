"""Descriptive statistics and data quality metrics for the ratings archive."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    grouping,
    lit,
    sqrt,
    when,
)

from reelwise.functions.epoch import DAY, period_number, utc_year
from reelwise.functions.numeric import weighted_mean
from reelwise.functions.text import null_if_empty
from reelwise.operators import leaderboards, matrix
from reelwise.operators.joins import lookup_join
from reelwise.operators.matrix import CELL_KEYS
from reelwise.operators.ranking import with_running_total
from reelwise.sources.dataset import is_usable
from reelwise.sources.workspace import materialize

RATING_SCALE = [half_stars / 2 for half_stars in range(1, 11)]


def matrix_size(raw_ratings: DataFrame) -> DataFrame:
    """Return one row counting valid and skipped ratings, and valid users, movies and cells."""
    cells = _nullify_unusable_rows(raw_ratings).groupBy(*CELL_KEYS).count()
    is_valid = col("user_id").isNotNull()
    return cells.agg(
        _sum_if("count", is_valid).alias("rating_count"),
        _sum_if("count", ~is_valid).alias("skipped_count"),
        count_distinct("user_id").alias("user_count"),
        count_distinct("movie_id").alias("movie_count"),
        count("user_id").alias("cell_count"),
    )


def describe_groups(ratings: DataFrame, group_col: str) -> DataFrame:
    """Compute rating count, distinct user and movie counts, and mean rating by ``group_col``."""
    return ratings.groupBy(group_col).agg(
        count("*").alias("rating_count"),
        count_distinct("user_id").alias("user_count"),
        count_distinct("movie_id").alias("movie_count"),
        avg("rating").alias("mean_rating"),
    )


def movie_statistics(ratings: DataFrame, movies: DataFrame) -> DataFrame:
    """Compute counts, mean, standard deviation and exact median per catalogued or rated movie."""
    audience_sizes = matrix.audience_sizes(matrix.rated_cells(ratings))
    catalogued = movies.select("movie_id", lit(True).alias("in_catalogue")).distinct()
    rating_stats = _rating_distribution_stats(ratings).join(audience_sizes, "movie_id")
    movie_stats = rating_stats.join(catalogued, "movie_id", "full")
    return movie_stats.fillna(
        {"in_catalogue": False, "rating_count": 0, "audience": 0}
    ).select(
        "movie_id",
        "in_catalogue",
        "rating_count",
        col("audience").alias("user_count"),
        "mean_rating",
        "stddev_rating",
        "median_rating",
    )


def genre_period_statistics(ratings: DataFrame, movies: DataFrame) -> DataFrame:
    """Compute each genre's counts, mean and share of all ratings, per year and for 'all' years."""
    with_year = ratings.withColumn("year", utc_year(col("ts"))).dropna(subset="year")
    period = coalesce(col("year").cast("string"), lit("all")).alias("period")

    first_year = F.min("year").over(Window.partitionBy("user_id", "genre"))
    by_user = leaderboards.aggregate_user_genres(with_year, movies, "year").withColumn(
        "is_new", col("year") == first_year
    )
    user_count = when(grouping("year") == 1, count_if("is_new")).otherwise(count("*"))
    by_period = (
        by_user.groupingSets([["genre", "year"], ["genre"]], "genre", "year")
        .agg(
            F.sum("genre_count").alias("rating_count"),
            user_count.alias("user_count"),
            (F.sum("genre_sum") / F.sum("genre_count")).alias("mean_rating"),
        )
        .select("genre", period, "rating_count", "user_count", "mean_rating")
    )
    period_totals = with_year.rollup("year").count().select(period, "count")
    share = col("rating_count") / col("count")
    return by_period.join(period_totals, "period").select(
        *by_period.columns, share.alias("share")
    )


def audit(raw_ratings: DataFrame, movies: DataFrame) -> DataFrame:
    """Count data quality issues that silently affect other results, one ``total`` per ``finding``.

    The ratings are scanned once and aggregated in stages: by distinct row, by cell, then by movie.
    """
    versions = (
        _nullify_unusable_rows(raw_ratings).groupBy(*CELL_KEYS, "rating", "ts").count()
    )
    cell_counts = versions.groupBy(*CELL_KEYS).agg(
        F.sum("count").alias("rows"),
        count("*").alias("versions"),
        _sum_if("count", ~col("rating").isin(RATING_SCALE)).alias("off_scale"),
    )
    movie_counts = cell_counts.groupBy("movie_id").agg(
        F.sum("rows").alias("rows"),
        F.sum(col("rows") - col("versions")).alias("repeats"),
        F.sum("off_scale").alias("off_scale"),
        count_if(col("versions") > 1).alias("rated_again"),
    )
    catalogue_counts = movies.groupBy("movie_id").agg(
        count("*").alias("listings"),
        count(null_if_empty("genres")).alias("with_genres"),
    )
    is_complete = col("movie_id").isNotNull()
    findings = {
        "incomplete_rows": _sum_if("rows", ~is_complete),
        "off_scale_rows": _sum_if("off_scale", is_complete),
        "repeated_rows": _sum_if("repeats", is_complete),
        "rated_again_pairs": _sum_if("rated_again", is_complete),
        "unknown_movie_rows": _sum_if("rows", is_complete & col("listings").isNull()),
        "repeated_movies": count_if(col("listings") > 1),
        "genreless_movies": count_if(col("with_genres") == 0),
        "unrated_movies": count_if(col("rows").isNull()),
    }
    totals = movie_counts.join(catalogue_counts, "movie_id", "full").agg(
        *(total.alias(finding) for finding, total in findings.items())
    )
    return totals.unpivot([], list(findings), "finding", "total")


def detect_bursts(
    ratings: DataFrame,
    min_ratings: int = 20,
    spike_factor: int = 10,
    lookback_days: int = 28,
) -> DataFrame:
    """Find days when a movie's rating count reached ``spike_factor`` times its daily mean.

    The mean covers the preceding ``lookback_days``. ``lone_users`` counts that day's raters who
    never rated another movie, which is a sign of coordinated rating manipulation.
    """
    day_keys = ["movie_id", "epoch_day"]
    with_day = ratings.withColumn("epoch_day", period_number(col("ts"), DAY))
    daily_stats = with_day.groupBy(*day_keys).agg(
        count("*").alias("rating_count"), avg("rating").alias("mean_rating")
    )
    # Each movie now has at most one row per day, so popular movies cannot skew this window.
    lookback_window = (
        Window.partitionBy("movie_id")
        .orderBy("epoch_day")
        .rangeBetween(-lookback_days, -1)
    )
    bursts = daily_stats.withColumn(
        "prior_count", coalesce(F.sum("rating_count").over(lookback_window), lit(0))
    ).filter(
        (col("rating_count") >= min_ratings)
        & (col("rating_count") * lookback_days >= col("prior_count") * spike_factor)
    )

    has_single_movie = F.min("movie_id") == F.max("movie_id")
    users = ratings.groupBy("user_id").agg(has_single_movie.alias("is_lone"))
    daily_raters = with_day.select("user_id", *day_keys).distinct()
    single_movie_user_counts = (
        lookup_join(daily_raters, users.filter("is_lone"), "user_id", "left_semi")
        .groupBy(*day_keys)
        .agg(count("*").alias("lone_users"))
    )
    return (
        bursts.join(single_movie_user_counts, day_keys, "left")
        .fillna({"lone_users": 0})
        .select(*day_keys, "rating_count", "prior_count", "mean_rating", "lone_users")
    )


def _rating_distribution_stats(ratings: DataFrame) -> DataFrame:
    """Compute mean, standard deviation and median from each movie's rating histogram.

    The histogram stays small even for popular movies.
    """
    histogram = ratings.groupBy("movie_id", "rating").count()
    cumulative = materialize(
        with_running_total(histogram, ["movie_id"], ["rating"], col("count"), "up_to")
    )
    movie_means = cumulative.groupBy("movie_id").agg(
        F.sum("count").alias("rating_count"),
        weighted_mean("rating", "count").alias("mean_rating"),
    )
    bin_start = col("up_to") - col("count")
    bin_end = col("up_to")
    bins = lookup_join(cumulative, movie_means, "movie_id").withColumns(
        {
            "middle": when(
                col("rating_count").between(2 * bin_start, 2 * bin_end), col("rating")
            ),
            "deviation": F.pow(col("rating") - col("mean_rating"), 2),
        }
    )
    stddev = when(count("*") > 1, sqrt(weighted_mean("deviation", "count"))).otherwise(
        0.0
    )
    return bins.groupBy("movie_id").agg(
        F.max("rating_count").alias("rating_count"),
        F.max("mean_rating").alias("mean_rating"),
        stddev.alias("stddev_rating"),
        avg("middle").alias("median_rating"),
    )


def _nullify_unusable_rows(raw_ratings: DataFrame) -> DataFrame:
    """Set every column of invalid rows to null, so they form a single group in any aggregation."""
    return raw_ratings.select(
        *(when(is_usable(), col(name)).alias(name) for name in raw_ratings.columns)
    )


def _sum_if(value_col: str, condition: Column) -> Column:
    return coalesce(F.sum(when(condition, col(value_col))), lit(0))
