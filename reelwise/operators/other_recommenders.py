"""Baseline recommenders to compare with the item-based one and cover movies it cannot score."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    desc,
    explode,
    expr,
    size,
    sort_array,
)

from reelwise.functions.numeric import rounded_desc, cosine_similarity, weighted_mean
from reelwise.operators import catalogue, co_ratings, matrix
from reelwise.operators.joins import lookup_join
from reelwise.operators.matrix import CELL_KEYS
from reelwise.operators.ranking import top_k
from reelwise.operators.recommender import DEFAULT_TOP_N, top_n_per_user, exclude_seen
from reelwise.operators.tiling import tiled_join
from reelwise.sources.workspace import materialize


def slope_one(
    ratings: DataFrame, profiles: DataFrame, n: int = DEFAULT_TOP_N, min_votes: int = 5
) -> DataFrame:
    """Recommend with weighted Slope One (Lemire and Maclachlan, 2005) on the latest ratings.

    Every user who rated both a profile movie and the candidate contributes one vote: the target
    user's rating of the profile movie plus the rater's difference between the two. Differences are
    aggregated per movie pair before joining the profiles, so ``ratings`` is read once regardless
    of the number of target users.
    """
    latest_ratings = matrix.materialize_latest_ratings(ratings)
    differences = (
        co_ratings.between(
            co_ratings.filter_by_movies(latest_ratings, profiles), latest_ratings
        )
        .groupBy(*co_ratings.PAIR_KEYS)
        .agg(
            F.sum(expr("rating_b - rating_a")).alias("gain"), count("*").alias("votes")
        )
    )
    profile_ratings = matrix.get_latest_ratings(profiles).withColumnRenamed(
        "movie_id", "movie_a"
    )
    vote_total = F.sum(col("rating") * col("votes") + col("gain"))
    predictions = (
        lookup_join(differences, profile_ratings, "movie_a")
        .groupBy("user_id", col("movie_b").alias("movie_id"))
        .agg(
            (vote_total / F.sum("votes")).alias("score"), F.sum("votes").alias("votes")
        )
        .filter(col("votes") >= min_votes)
    )
    return top_n_per_user(exclude_seen(predictions, profiles), n, "votes")


def user_based(
    ratings: DataFrame,
    profiles: DataFrame,
    n: int = DEFAULT_TOP_N,
    num_neighbours: int = 50,
    min_common: int = 3,
) -> DataFrame:
    """Recommend from the ratings of the ``num_neighbours`` users most similar to each profile."""
    peer_ratings = materialize(
        matrix.get_latest_ratings(ratings).select(
            col("user_id").alias("peer"), "movie_id", "rating"
        )
    )
    profile_ratings = matrix.get_latest_ratings(profiles).select(
        *CELL_KEYS, col("rating").alias("own_rating")
    )
    x, y = col("own_rating"), col("rating")
    similarities = (
        lookup_join(peer_ratings, profile_ratings, "movie_id")
        .groupBy("user_id", "peer")
        .agg(
            cosine_similarity(F.sum(x * y), F.sum(x * x), F.sum(y * y)).alias(
                "similarity"
            ),
            count("*").alias("common"),
        )
        .filter((col("common") >= min_common) & (col("similarity") > 0))
    )
    similarity_order = [rounded_desc("similarity"), desc("common"), "peer"]
    nearest_neighbours = top_k(
        similarities, ["user_id"], similarity_order, num_neighbours
    )
    predictions = (
        lookup_join(peer_ratings, materialize(nearest_neighbours), "peer")
        .groupBy(*CELL_KEYS)
        .agg(
            weighted_mean("rating", "similarity").alias("score"),
            count("*").alias("voters"),
        )
    )
    score_order = [rounded_desc("score"), desc("voters"), "movie_id"]
    top_n = top_k(exclude_seen(predictions, profiles), ["user_id"], score_order, n)
    return top_n.select("user_id", "rank", "movie_id", "score", "voters")


def recommend_by_genre_affinity(
    ratings: DataFrame, movies: DataFrame, profiles: DataFrame, n: int = DEFAULT_TOP_N
) -> DataFrame:
    """Rank unrated (cold-start) movies by cosine similarity to each user's genre weights."""
    genres = materialize(catalogue.movie_genres(movies))
    weights = (
        lookup_join(profiles, genres, "movie_id")
        .groupBy("user_id", "genre")
        .agg(F.sum("rating").alias("weight"))
    )
    squared_norms = weights.groupBy("user_id").agg(
        F.sum(F.pow("weight", 2)).alias("squares")
    )
    affinities = materialize(weights.join(squared_norms, "user_id"))

    unrated = genres.join(
        ratings.select("movie_id").distinct(), "movie_id", "left_anti"
    )
    candidates = materialize(_prune_candidates(unrated, profiles, n))
    predictions = (
        tiled_join(affinities, candidates, ["genre"])
        .groupBy(*CELL_KEYS)
        .agg(
            cosine_similarity(
                F.sum("weight"), F.max("genre_count"), F.max("squares")
            ).alias("score")
        )
    )
    return top_n_per_user(exclude_seen(predictions, profiles), n)


def _prune_candidates(genres: DataFrame, profiles: DataFrame, n: int) -> DataFrame:
    """Return the genre rows of the movies that could appear in any user's top ``n``.

    Movies with the same genres tie for every user, and ties go to the lower id. Movies in a profile
    may be excluded as seen, so all of them are kept. Of the rest, only the first ``n`` per genre
    combination can be recommended.
    """
    genre_sets = genres.groupBy("movie_id").agg(
        sort_array(collect_list("genre")).alias("genres")
    )
    profile_movies = profiles.select("movie_id").distinct()
    top_unseen = top_k(
        genre_sets.join(profile_movies, "movie_id", "left_anti"),
        ["genres"],
        ["movie_id"],
        n,
    )
    candidates = top_unseen.drop("rank").unionByName(
        genre_sets.join(profile_movies, "movie_id")
    )
    return candidates.select(
        "movie_id",
        size("genres").alias("genre_count"),
        explode("genres").alias("genre"),
    )
