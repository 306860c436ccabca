"""Per-genre leaderboards of the most active users and the top-rated movies."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    desc,
    inline,
    lit,
    pmod,
    rank,
    struct,
    when,
)

from reelwise.functions.epoch import utc_year
from reelwise.functions.numeric import rounded_desc, rounded_mean
from reelwise.operators import catalogue
from reelwise.operators.joins import lookup_join, partition_count
from reelwise.operators.per_user import Spread
from reelwise.operators.ranking import collect_ranked, top_k
from reelwise.sources.workspace import materialize

DEFAULT_TOP_K = 5

# Maps each leaderboard to its tie-breaker column, which is reported alongside the count.
BOARD_METRICS = {
    "count": None,
    "total": "total_count",
    "genre_mean": "genre_avg",
    "overall_mean": "overall_avg",
}


def genre_aggregates() -> list[Column]:
    """Return the ``genre_count`` and ``genre_sum`` aggregates for ratings with ``mentions``."""
    return [
        F.sum(value).alias(name)
        for name, value in _weighted_genre_values(col("mentions")).items()
    ]


def aggregate_user_genres(ratings: DataFrame, movies: DataFrame, *by: str) -> DataFrame:
    """Compute `genre_aggregates` per genre, ``by`` columns and user, partitioned by user."""
    spread = Spread.of(ratings)
    by_genre = catalogue.ratings_by_genre(ratings, movies, spread)
    return spread.sums(
        by_genre, ["genre", *by], _weighted_genre_values(col("mentions"))
    )


def genre_activity(ratings: DataFrame, movies: DataFrame) -> DataFrame:
    """Return each user's ``genre_count``, ``genre_sum`` and rounded ``genre_avg`` per genre."""
    totals = aggregate_user_genres(ratings, movies)
    return totals.withColumn("genre_avg", rounded_mean("genre_sum", "genre_count"))


def user_activity(ratings: DataFrame) -> DataFrame:
    """Return each user's overall ``total_count``, ``total_sum`` and rounded ``overall_avg``."""
    totals = ratings.groupBy("user_id").agg(
        count("*").alias("total_count"), F.sum("rating").alias("total_sum")
    )
    return totals.withColumn("overall_avg", rounded_mean("total_sum", "total_count"))


def aggregate_activity(ratings: DataFrame, movies: DataFrame) -> DataFrame:
    """Count and sum ratings per user and genre, with a null-genre row for each user's totals.

    Adding the null genre to every movie computes both aggregation levels in one pass.
    """
    genres = catalogue.mentions_with_overall(movies)
    spread = Spread.of(ratings)
    by_genre = spread.expanded(ratings, genres, "left")
    return spread.sums(
        by_genre, ["genre"], _weighted_genre_values(coalesce("mentions", lit(1)))
    )


def overall_value(metric: str) -> Column:
    """Propagate ``metric`` from a user's null-genre row to their other rows (one per genre)."""
    overall = when(col("genre").isNull(), col(metric))
    return F.max(overall).over(Window.partitionBy("user_id"))


def full_activity(ratings: DataFrame, movies: DataFrame) -> DataFrame:
    """Return `genre_activity` with each user's ``total_count`` and ``overall_avg`` added.

    The overall metrics include ratings of unknown movies and of movies without a genre.
    """
    return (
        aggregate_activity(ratings, movies)
        .withColumn("genre_avg", rounded_mean("genre_sum", "genre_count"))
        .withColumns(
            {
                "total_count": overall_value("genre_count"),
                "overall_avg": overall_value("genre_avg"),
            }
        )
        .filter(col("genre").isNotNull())
    )


def rank_users(
    activity: DataFrame, metric: str | None = None, k: int = DEFAULT_TOP_K
) -> DataFrame:
    """Rank each genre's ``k`` most active users, breaking ties by higher metric, then lower id."""
    metrics = ["genre_count", metric] if metric else ["genre_count"]
    order = [*map(desc, metrics), "user_id"]
    return top_k(activity, ["genre"], order, k).select(
        "genre", "rank", "user_id", *metrics
    )


def leaderboard(
    ratings: DataFrame, movies: DataFrame, board: str = "count", k: int = DEFAULT_TOP_K
) -> DataFrame:
    """Build one `BOARD_METRICS` board. Tie-breakers differ, so boards can list different users."""
    metric = BOARD_METRICS[board]
    compute_activity = (
        full_activity if metric in ("total_count", "overall_avg") else genre_activity
    )
    return rank_users(compute_activity(ratings, movies), metric, k)


def all_leaderboards(
    ratings: DataFrame, movies: DataFrame, k: int = DEFAULT_TOP_K
) -> DataFrame:
    """Build all boards in one pass, as ordered ``user_ids`` and ``genre_counts`` per genre."""
    boards = [
        struct(
            lit(board).alias("board"),
            (col(metric) if metric else lit(0)).cast("double").alias("metric"),
        )
        for board, metric in BOARD_METRICS.items()
    ]
    entries = _filter_top_k_candidates(full_activity(ratings, movies), k).select(
        "genre", "user_id", "genre_count", inline(array(*boards))
    )
    order = [desc("genre_count"), desc("metric"), "user_id"]
    ranked_arrays = collect_ranked("user_id", "genre_count")
    return (
        top_k(entries, ["genre", "board"], order, k)
        .groupBy("board", "genre")
        .agg(
            ranked_arrays["user_id"].alias("user_ids"),
            ranked_arrays["genre_count"].alias("genre_counts"),
        )
    )


def yearly_top_users(
    ratings: DataFrame, movies: DataFrame, k: int = DEFAULT_TOP_K
) -> DataFrame:
    """Return the ``k`` most active users per genre and year, with an uncapped ``previous_rank``.

    The previous rank is the number of users who sorted at or before the user in the prior year.
    Counting them only for the top users avoids a full sort of every genre's users.
    """
    group_keys = ["genre", "rating_year"]
    with_year = ratings.withColumn("rating_year", utc_year(col("ts"))).dropna(
        subset="rating_year"
    )
    counts = materialize(
        aggregate_user_genres(with_year, movies, "rating_year").drop("genre_sum")
    )
    candidates = lookup_join(
        counts, _count_cutoffs(counts, group_keys, k), group_keys
    ).filter("genre_count >= entry")
    top_users = materialize(
        top_k(candidates.drop("entry"), group_keys, [desc("genre_count"), "user_id"], k)
    )

    previous_year = counts.select(
        "genre",
        (col("rating_year") + 1).alias("rating_year"),
        "user_id",
        struct((-col("genre_count")).alias("fewer"), "user_id").alias("place"),
    )
    top_sort_keys = previous_year.join(top_users, [*group_keys, "user_id"], "left_semi")
    all_sort_keys = previous_year.select(*group_keys, col("place").alias("rival_place"))
    previous_ranks = (
        lookup_join(all_sort_keys, materialize(top_sort_keys), group_keys)
        .filter(col("rival_place") <= col("place"))
        .groupBy(*group_keys, "user_id")
        .agg(count("*").alias("previous_rank"))
    )
    return top_users.join(previous_ranks, [*group_keys, "user_id"], "left").select(
        *group_keys, "rank", "user_id", "genre_count", "previous_rank"
    )


def top_rated_movies(
    ratings: DataFrame,
    movies: DataFrame,
    k: int = DEFAULT_TOP_K,
    prior_ratings: int = 25,
) -> DataFrame:
    """Rank each genre's top movies by Bayesian average (``prior_ratings`` at the global mean)."""
    totals = materialize(
        ratings.groupBy("movie_id").agg(
            count("*").alias("rating_count"), F.sum("rating").alias("total")
        )
    )
    global_mean = totals.select(F.sum("total") / F.sum("rating_count")).scalar()
    score = (col("total") + prior_ratings * global_mean) / (
        col("rating_count") + prior_ratings
    )
    scored = totals.withColumn("score", score).join(
        catalogue.movie_genres(movies), "movie_id"
    )
    top_movies = top_k(scored, ["genre"], [rounded_desc("score"), "movie_id"], k)
    return catalogue.with_titles(
        top_movies, catalogue.max_title_per_movie(movies)
    ).select("genre", "rank", "movie_id", "title", "rating_count", "score")


def _weighted_genre_values(mentions: Column) -> dict[str, Column]:
    return {"genre_count": mentions, "genre_sum": mentions * col("rating")}


def _count_cutoffs(counts: DataFrame, group_keys: list[str], k: int) -> DataFrame:
    """Return each group's ``k``-th highest distinct count as ``entry``, a top-k lower bound."""
    distinct_counts = counts.select(*group_keys, "genre_count").distinct()
    top_counts = top_k(distinct_counts, group_keys, [desc("genre_count")], k)
    return materialize(
        top_counts.groupBy(*group_keys).agg(F.min("genre_count").alias("entry"))
    )


def _filter_top_k_candidates(activity: DataFrame, k: int) -> DataFrame:
    """Drop users outranked by ``k`` others on count alone, as no tie-breaker can qualify them.

    All ties must be kept and there may be many, so users are ranked within hash buckets only.
    """
    bucket = pmod(F.hash("user_id"), lit(partition_count(activity)))
    bucket_rank = rank().over(
        Window.partitionBy("genre", bucket).orderBy(desc("genre_count"))
    )
    return (
        activity.withColumn("place", bucket_rank)
        .filter(col("place") <= k)
        .drop("place")
    )
