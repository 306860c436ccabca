"""Item-based recommendations, scored by the similarity-weighted mean of a user's ratings."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count,
    desc,
    lit,
    try_divide,
    when,
)

from reelwise.functions.numeric import rounded_desc
from reelwise.operators import catalogue, matrix, neighbours, similarity
from reelwise.operators.joins import lookup_join
from reelwise.operators.matrix import CELL_KEYS
from reelwise.operators.ranking import top_k, with_position
from reelwise.operators.tiling import prefix_join
from reelwise.sources.workspace import materialize

DEFAULT_TOP_N = 50


def gather_evidence(similarities: DataFrame, profile_cells: DataFrame) -> DataFrame:
    """Return one row per user, rated movie (``source``) and candidate movie (``movie_id``).

    ``profile_cells`` are aggregated cells. ``similarities`` are directed from ``movie_a`` to
    ``movie_b``.
    """
    similar_movies = similarities.select(
        col("movie_a").alias("source"),
        col("movie_b").alias("movie_id"),
        "similarity",
        "co_raters",
    )
    rated_movies = profile_cells.select(
        "user_id", col("movie_id").alias("source"), "n", "total"
    )
    return lookup_join(similar_movies, rated_movies, "source")


def profile_evidence(ratings: DataFrame, profiles: DataFrame) -> DataFrame:
    """Run `gather_evidence` for users outside ``ratings``, computing only the similarities needed."""
    similarities = similarity.similarities_from(ratings, profiles)
    return gather_evidence(similarities, matrix.aggregate_cells(profiles))


def top_k_evidence(evidence: DataFrame, k: int) -> DataFrame:
    """Keep the ``k`` most similar rated movies for each user and candidate movie."""
    order_by = neighbours.most_similar_first("source")
    return top_k(evidence, ["movie_id", "user_id"], order_by, k).drop("rank")


def predict(evidence: DataFrame, *extra_aggs: Column) -> DataFrame:
    """Compute ``score``, its denominator ``weight`` and ``evidence_rows`` per user and movie.

    ``extra_aggs`` are additional aggregates of the evidence. Movies with zero weight are dropped.
    """
    weight = F.sum(col("similarity") * col("n"))
    predictions = evidence.groupBy(*CELL_KEYS).agg(
        try_divide(F.sum(col("similarity") * col("total")), weight).alias("score"),
        weight.alias("weight"),
        F.sum("n").alias("evidence_rows"),
        *extra_aggs,
    )
    return predictions.filter(col("score").isNotNull())


def exclude_seen(predictions: DataFrame, seen: DataFrame) -> DataFrame:
    """Remove predictions for the (user, movie) pairs in ``seen``."""
    return predictions.join(matrix.rated_cells(seen), CELL_KEYS, "left_anti")


def top_n_per_user(
    predictions: DataFrame, n: int = DEFAULT_TOP_N, *extra_cols: str
) -> DataFrame:
    """Return each user's ``n`` highest-scoring movies, breaking ties by lower movie id."""
    top_n = top_k(predictions, ["user_id"], [rounded_desc("score"), "movie_id"], n)
    return top_n.select("user_id", "rank", "movie_id", "score", *extra_cols)


def predict_unseen(ratings: DataFrame, profiles: DataFrame) -> DataFrame:
    """Run `predict` for every unseen movie that shares a rater with one in the user's profile."""
    return exclude_seen(predict(profile_evidence(ratings, profiles)), profiles)


def recommend(
    similarities: DataFrame,
    profiles: DataFrame,
    n: int = DEFAULT_TOP_N,
    k: int | None = None,
    exclude_rated: bool = True,
) -> DataFrame:
    """Return each user's top ``n`` using any similarities directed from ``movie_a`` to ``movie_b``.

    If ``k`` is set, a movie is scored only from the ``k`` profile movies most similar to it.
    Each user is scored independently.
    """
    evidence = gather_evidence(similarities, matrix.aggregate_cells(profiles))
    predictions = predict(evidence if k is None else top_k_evidence(evidence, k))
    return top_n_per_user(
        exclude_seen(predictions, profiles) if exclude_rated else predictions, n
    )


def with_titles(recommendations: DataFrame, titles: DataFrame) -> DataFrame:
    """Add a ``title`` column, looking up only the recommended movies."""
    return catalogue.with_titles(recommendations, titles).select(
        "user_id", "rank", "movie_id", "title", "score"
    )


def recommend_from_lists(
    neighbour_lists: DataFrame, profile_cells: DataFrame, n: int = DEFAULT_TOP_N
) -> DataFrame:
    """Return the top ``n`` unseen movies for any number of users from stored ``neighbour_lists``.

    ``profile_cells`` are materialized, aggregated cells. A cell with no ratings only marks a movie
    as seen.
    """

    def rank_unseen(evidence: DataFrame) -> DataFrame:
        predictions = predict(
            evidence, bool_or(col("similarity").isNull()).alias("is_seen")
        )
        return top_n_per_user(predictions.filter(~col("is_seen")), n)

    return neighbours.follow_lists(neighbour_lists, profile_cells, rank_unseen)


def recommend_with_reasons(
    ratings: DataFrame, profiles: DataFrame, n: int = DEFAULT_TOP_N
) -> DataFrame:
    """Return each user's top ``n`` with the profile movie that contributes most to each score."""
    evidence = materialize(profile_evidence(ratings, profiles))
    top_n = top_n_per_user(exclude_seen(predict(evidence), profiles), n, "weight")
    contribution = col("similarity") * col("total") / col("weight")
    contributions = evidence.join(top_n, CELL_KEYS).withColumn(
        "contribution", contribution
    )
    top_contributors = top_k(
        contributions.withColumnRenamed("rank", "place"),
        CELL_KEYS,
        [rounded_desc("contribution"), "source"],
        1,
    )
    return top_contributors.select(
        "user_id",
        col("place").alias("rank"),
        "movie_id",
        "score",
        col("source").alias("reason_movie_id"),
        "contribution",
    )


def top_n_per_genre(predictions: DataFrame, movies: DataFrame, n: int) -> DataFrame:
    """Return the top ``n`` movies per user and genre. A movie may appear under several genres."""
    with_genres = lookup_join(predictions, catalogue.movie_genres(movies), "movie_id")
    top_n = top_k(
        with_genres, ["user_id", "genre"], [rounded_desc("score"), "movie_id"], n
    )
    return top_n.select("user_id", "genre", "rank", "movie_id", "score")


def rank_by_popularity(ratings: DataFrame) -> DataFrame:
    """Assign each rated movie a ``position`` by descending row count, breaking ties by lower id."""
    counts = ratings.groupBy("movie_id").count()
    return with_position(counts, [], [desc("count"), "movie_id"], "position").drop(
        "count"
    )


def get_fallback_candidates(
    users: DataFrame, seen: DataFrame, ranked_movies: DataFrame, n: int
) -> DataFrame:
    """Return at least the first ``n`` unseen movies in ``ranked_movies`` for each user."""
    history_lengths = users.join(matrix.history_lengths(seen), "user_id", "left")
    prefix_lengths = history_lengths.select(
        "user_id", (coalesce("movie_count", lit(0)) + n).alias("reach")
    )
    return exclude_seen(prefix_join(prefix_lengths, ranked_movies), seen).select(
        *CELL_KEYS, "position"
    )


def fill_with_fallback(
    predictions: DataFrame, fallback: DataFrame, n: int
) -> DataFrame:
    """Return each user's top ``n``: scored movies, then other ``fallback`` ones by ``position``."""
    candidates = predictions.select(*CELL_KEYS, "score").join(
        fallback, CELL_KEYS, "full"
    )
    fallback_position = when(col("score").isNull(), col("position"))
    return top_k(
        candidates,
        ["user_id"],
        [rounded_desc("score"), fallback_position, "movie_id"],
        n,
    )


def recommend_with_fallback(
    ratings: DataFrame,
    profiles: DataFrame,
    users: DataFrame,
    n: int = DEFAULT_TOP_N,
    min_co_raters: int = 5,
    min_sources: int = 3,
) -> DataFrame:
    """Return a full recommendation list for all ``users``, even those with no usable ratings.

    A movie is labelled 'personal' if it is scored from at least ``min_sources`` profile movies, each
    with at least ``min_co_raters``. Remaining slots go to the most-rated other movies, labelled
    'popular'.
    """
    evidence = profile_evidence(ratings, profiles).filter(
        col("co_raters") >= min_co_raters
    )
    predictions = predict(evidence, count("*").alias("sources"))
    personalized = exclude_seen(
        predictions.filter(col("sources") >= min_sources), profiles
    )
    fallback = get_fallback_candidates(
        users, matrix.rated_cells(profiles), rank_by_popularity(ratings), n
    )
    source = when(col("score").isNull(), "popular").otherwise("personal")
    return fill_with_fallback(personalized, fallback, n).select(
        "user_id", "rank", "movie_id", source.alias("source"), "score"
    )
