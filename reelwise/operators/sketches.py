"""Approximate genre statistics from sketches whose size does not grow with the user count."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    col,
    greatest,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union,
    hll_union_agg,
    inline,
    least,
    lit,
    percentile_approx,
    when,
)

from reelwise.operators import catalogue, leaderboards
from reelwise.operators.joins import lookup_join
from reelwise.operators.tiling import tiled_self_join
from reelwise.sources.workspace import materialize

# 2**15 HyperLogLog registers take 32 kB and have a standard error of 0.6%.
REGISTER_BITS = 15

# A percentile's rank error is at most the number of values divided by this accuracy.
PERCENTILE_ACCURACY = 2_000


def audience_sketches(
    ratings: DataFrame, movies: DataFrame, by: Sequence[str] = ()
) -> DataFrame:
    """Build a mergeable HyperLogLog ``sketch`` of distinct users per genre and ``by`` columns."""
    genre_ratings = lookup_join(ratings, catalogue.movie_genres(movies), "movie_id")
    sketch = hll_sketch_agg("user_id", REGISTER_BITS)
    return genre_ratings.groupBy("genre", *by).agg(sketch.alias("sketch"))


def audiences_by_source(sketches: DataFrame, sources: Sequence[str]) -> DataFrame:
    """Estimate ``<source>_users`` per genre, and ``all_users`` from the merged sketches."""

    def estimate_users(source: str) -> Column:
        estimate = when(
            col("source") == source, hll_sketch_estimate("sketch")
        ).otherwise(0)
        return F.max(estimate).alias(f"{source}_users")

    union_estimate = hll_sketch_estimate(hll_union_agg("sketch"))
    return sketches.groupBy("genre").agg(
        *map(estimate_users, sources), union_estimate.alias("all_users")
    )


def audience_overlaps(sketches: DataFrame) -> DataFrame:
    """Estimate user intersection and union sizes per genre pair, given one sketch per genre."""
    with_estimates = sketches.select(
        lit(0).alias("catalogue"), "*", hll_sketch_estimate("sketch").alias("users")
    )
    pairs = tiled_self_join(
        materialize(with_estimates), ["catalogue"], "genre", strip_rows=32
    )
    union_size = hll_sketch_estimate(hll_union("sketch_a", "sketch_b"))
    overlap = col("users_a") + col("users_b") - col("either_users")
    clamped_overlap = least(
        greatest(overlap, lit(0)), "users_a", "users_b", "either_users"
    )
    return pairs.withColumn("either_users", union_size).select(
        "genre_a", "genre_b", clamped_overlap.alias("shared_users"), "either_users"
    )


def activity_percentiles(
    ratings: DataFrame,
    movies: DataFrame,
    percentiles: Sequence[int] = (25, 50, 75, 90, 99),
) -> DataFrame:
    """Estimate percentiles of per-user rating count and mean rating for each genre."""
    quantiles = [percentile / 100 for percentile in percentiles]
    mean_rating = col("genre_sum") / col("genre_count")
    genre_percentiles = (
        leaderboards.genre_activity(ratings, movies)
        .groupBy("genre")
        .agg(
            percentile_approx("genre_count", quantiles, PERCENTILE_ACCURACY).alias(
                "count_value"
            ),
            percentile_approx(mean_rating, quantiles, PERCENTILE_ACCURACY).alias(
                "mean_value"
            ),
        )
        .withColumn("pct", lit(list(percentiles)))
    )
    return genre_percentiles.select(
        "genre", inline(arrays_zip("pct", "count_value", "mean_value"))
    )
