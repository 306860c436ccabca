"""Item-to-item cosine similarity (Sarwar et al., WWW 2001) and related measures.

The similarity of two movies is sum(xy) / sqrt(sum(xx) * sum(yy)) over all pairs of ratings x, y
given to them by the same user, and ``co_raters`` counts those pairs. All three sums cover only the
common raters, so any subset of the model can be computed independently.
"""

from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, covar_pop, least, lit, var_pop, when

from reelwise.functions.numeric import clamp, cosine_similarity
from reelwise.operators import co_ratings, matrix
from reelwise.operators.co_ratings import PAIR_KEYS
from reelwise.operators.joins import lookup_join
from reelwise.operators.partners import SALT_COLUMN
from reelwise.operators.ranking import top_k
from reelwise.sources.workspace import materialize

SUM_COLUMNS = ["dot", "squares_a", "squares_b", "co_raters"]

# Centred sums of squares and centred cosines below these thresholds are floating-point noise.
_VARIANCE_EPSILON = 1e-12
_CORRELATION_EPSILON = 1e-7


def cosine_terms(pairs: DataFrame) -> DataFrame:
    """Compute the `SUM_COLUMNS` terms for each co-rating of aggregated cells.

    A user with two ratings of one movie and three of the other contributes six rating pairs. Their
    sums factor into the per-cell sums, so repeated ratings never multiply rows.
    """
    return pairs.select(
        *PAIR_KEYS,
        *(name for name in pairs.columns if name == SALT_COLUMN),
        (col("total_a") * col("total_b")).alias("dot"),
        (col("squares_a") * col("n_b")).alias("squares_a"),
        (col("squares_b") * col("n_a")).alias("squares_b"),
        (col("n_a") * col("n_b")).alias("co_raters"),
    )


def sum_cosine_terms(terms: DataFrame) -> DataFrame:
    """Sum `SUM_COLUMNS` per pair. They are additive, so this also merges incremental updates."""
    return co_ratings.aggregate_by_pair(
        terms, *(F.sum(name).alias(name) for name in SUM_COLUMNS)
    )


def similarity_column() -> Column:
    """Compute cosine similarity from `SUM_COLUMNS`; null if either movie's co-ratings are all 0."""
    return cosine_similarity(col("dot"), col("squares_a"), col("squares_b"))


def similarities_from_sums(sums: DataFrame, *extra_cols: str) -> DataFrame:
    """Return the pairs with a non-null ``similarity``, plus ``co_raters`` and ``extra_cols``."""
    scored = sums.select(
        *PAIR_KEYS, similarity_column().alias("similarity"), "co_raters", *extra_cols
    )
    return scored.filter(col("similarity").isNotNull())


def from_co_ratings(pairs: DataFrame) -> DataFrame:
    """Compute similarities from co-ratings of aggregated cells, which must be complete per pair."""
    return similarities_from_sums(sum_cosine_terms(cosine_terms(pairs)))


def item_similarities(ratings: DataFrame) -> DataFrame:
    """Compute similarities for all movie pairs that share a rater, with ``movie_a < movie_b``."""
    return co_ratings.summarise_pairs(
        materialize(matrix.aggregate_cells(ratings)), from_co_ratings
    )


def similarities_from(ratings: DataFrame, movies: DataFrame) -> DataFrame:
    """Compute similarities from each of ``movies`` (``movie_a``) to every co-rated movie.

    The sums are linear in each side, so ``ratings`` is shuffled once, without pre-aggregation.
    """
    source_cells = matrix.aggregate_cells(co_ratings.filter_by_movies(ratings, movies))
    return from_co_ratings(
        co_ratings.between(source_cells, matrix.ratings_to_cells(ratings))
    )


def first_rating_pairs(ratings: DataFrame, order: str) -> DataFrame:
    """Return one directed co-rating per user, from their first to second rating by ``order``."""
    first_two = top_k(ratings, ["user_id"], [order, "movie_id", "rating"], 2)
    pivot_exprs = [
        F.max(when(col("rank") == rank, col(source_col))).alias(f"{prefix}_{suffix}")
        for source_col, prefix in (("movie_id", "movie"), ("rating", "rating"))
        for rank, suffix in ((1, "a"), (2, "b"))
    ]
    return (
        first_two.groupBy("user_id")
        .agg(*pivot_exprs)
        .filter(col("movie_b").isNotNull())
    )


def first_pair_similarities(ratings: DataFrame, order: str) -> DataFrame:
    """Build a directed, very sparse similarity model from `first_rating_pairs` only."""
    x, y = col("rating_a"), col("rating_b")
    pairs = first_rating_pairs(ratings, order).filter(col("movie_a") != col("movie_b"))
    terms = pairs.withColumns(dict(zip(SUM_COLUMNS, [x * y, x * x, y * y, lit(1)])))
    return similarities_from_sums(sum_cosine_terms(terms))


def supported_similarities(ratings: DataFrame, min_users: int) -> DataFrame:
    """Compute similarities from latest ratings for pairs with at least ``min_users`` co-raters."""

    def compute_similarities(pairs: DataFrame) -> DataFrame:
        scored = co_ratings.aggregate_by_pair(
            pairs,
            _cosine_agg("rating_a", "rating_b").alias("similarity"),
            count("*").alias("co_raters"),
        )
        return scored.filter(
            (col("co_raters") >= min_users) & col("similarity").isNotNull()
        )

    cells = co_ratings.filter_popular_movies(
        matrix.materialize_latest_ratings(ratings), min_users
    )
    similarities = co_ratings.summarise_pairs(
        cells.drop("audience"), compute_similarities, min_users
    )
    return similarities.withColumn("similarity", clamp("similarity", -1.0, 1.0))


def centred_similarities(ratings: DataFrame, min_users: int = 3) -> DataFrame:
    """Compute mean-centred similarities from the latest ratings to correct for rating bias.

    ``adjusted_cosine`` centres each rating on its user's mean, and ``pearson`` on its movie's mean
    over the common raters. The latter uses Spark's running moments, which stay exactly zero for
    equal ratings, whereas the naive difference of sums would leave floating-point error.
    """
    latest_ratings = matrix.materialize_latest_ratings(ratings)
    user_means = latest_ratings.groupBy("user_id").agg(avg("rating").alias("user_mean"))
    cells = co_ratings.filter_popular_movies(
        lookup_join(latest_ratings, user_means, "user_id", "left"), min_users
    )
    compute_measures = partial(_centred_measures, min_users=min_users)
    return co_ratings.summarise_pairs(
        cells.drop("audience"), compute_measures, min_users
    )


def _centred_measures(pairs: DataFrame, min_users: int) -> DataFrame:
    x, y = (col(name) - col("user_mean_a") for name in ("rating_a", "rating_b"))
    centred_squares_a, centred_squares_b = (
        var_pop(name) * count("*") for name in ("rating_a", "rating_b")
    )
    centred_dot = covar_pop("rating_a", "rating_b") * count("*")
    scored = co_ratings.aggregate_by_pair(
        pairs,
        count("*").alias("co_raters"),
        _denoised_cosine(F.sum(x * y), F.sum(x * x), F.sum(y * y)).alias(
            "adjusted_cosine"
        ),
        _denoised_cosine(centred_dot, centred_squares_a, centred_squares_b).alias(
            "pearson"
        ),
    )
    return scored.filter(col("co_raters") >= min_users)


def _cosine_agg(first: str, second: str) -> Column:
    x, y = col(first), col(second)
    return cosine_similarity(F.sum(x * y), F.sum(x * x), F.sum(y * y))


def _denoised_cosine(dot: Column, squares_a: Column, squares_b: Column) -> Column:
    cosine = cosine_similarity(dot, squares_a, squares_b)
    return (
        when(least(squares_a, squares_b) < _VARIANCE_EPSILON, None)
        .when(F.abs(cosine) < _CORRELATION_EPSILON, 0.0)
        .otherwise(cosine)
    )
