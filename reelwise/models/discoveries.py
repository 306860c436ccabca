"""Item-based recommendations from implicit feedback only (Deshpande and Karypis, 2004)."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_and, col, sqrt

from reelwise.functions.numeric import rounded_desc
from reelwise.operators import audiences, matrix, neighbours, recommender
from reelwise.operators.co_ratings import PAIR_KEYS
from reelwise.operators.joins import lookup_join
from reelwise.operators.matrix import CELL_KEYS
from reelwise.operators.ranking import top_k
from reelwise.sources.workspace import materialize


def recommend_long_tail(
    cells: DataFrame, n: int = 10, head_size: int = 50, min_movies: int = 5, k: int = 10
) -> DataFrame:
    """Recommend ``n`` unseen long-tail movies to each user who rated at least ``min_movies``.

    The ``head_size`` most popular movies are excluded. Each other movie keeps its ``k`` nearest
    neighbours by audience cosine similarity, and a candidate's score is the sum of its
    similarities in the neighbour lists of the user's movies. Short lists are padded by
    popularity, with a score of 0. ``cells`` should be materialized.
    """
    cells = cells.select(*CELL_KEYS)
    ranked = recommender.rank_by_popularity(cells)
    tail_movies = materialize(
        ranked.withColumn("position", col("position") - head_size).filter(
            "position > 0"
        )
    )
    tail_cells = lookup_join(cells, tail_movies, "movie_id", "left_semi")
    users = materialize(
        matrix.history_lengths(cells)
        .filter(col("movie_count") >= min_movies)
        .select("user_id")
    )
    seen = materialize(lookup_join(tail_cells, users, "user_id", "left_semi"))

    def rank_candidates(candidates: DataFrame) -> DataFrame:
        scored = candidates.groupBy(*CELL_KEYS).agg(
            F.round(F.sum("similarity"), 6).alias("score"),
            bool_and(col("similarity").isNotNull()).alias("is_new"),
        )
        return recommender.top_n_per_user(scored.filter("is_new"), n)

    top_n = materialize(
        neighbours.follow_lists(
            _build_neighbour_lists(tail_cells, k), seen, rank_candidates
        )
    )
    fallback_users = users.join(top_n.filter(col("rank") == n), "user_id", "left_anti")
    recommendations = recommender.fill_with_fallback(
        top_n,
        recommender.get_fallback_candidates(fallback_users, seen, tail_movies, n),
        n,
    )
    return recommendations.fillna({"score": 0.0}).select(
        "user_id", "rank", "movie_id", "score"
    )


def _build_neighbour_lists(cells: DataFrame, k: int) -> DataFrame:
    cosine = col("shared_users") / sqrt("audience_a") / sqrt("audience_b")
    pairs = audiences.directed(audiences.overlaps(cells, 2)).withColumn(
        "similarity", cosine
    )
    nearest = top_k(pairs, ["movie_a"], [rounded_desc("similarity"), "movie_b"], k)
    return materialize(
        neighbours.as_lists(nearest.select(*PAIR_KEYS, "rank", "similarity"))
    )
