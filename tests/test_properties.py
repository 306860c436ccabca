"""Tests for invariants that results must satisfy for any input."""

from itertools import combinations

from pyspark.sql import functions as F
from pyspark.sql.functions import desc, xxhash64

from reelwise.operators import lookalikes, recommender, similarity
from reelwise.sources.dataset import load_profiles, load_ratings
from tests.support import assert_same_rows, make_ratings_df, collect_sorted


def recommend(ratings, profiles, **options):
    model = similarity.similarities_from(ratings, profiles)
    return recommender.recommend(model, profiles, **options)


def shuffle_rows(df):
    return df.repartition(5, xxhash64(*df.columns)).sortWithinPartitions(desc("ts"))


def test_recommendations_are_independent_across_profiles(spark, awkward_dir):
    ratings = load_ratings(spark, awkward_dir)
    profiles = load_profiles(spark, awkward_dir)
    single_user_recs = recommend(ratings, profiles.filter("user_id = -8"))
    assert_same_rows(
        single_user_recs, recommend(ratings, profiles).filter("user_id = -8")
    )


def test_top_n_is_prefix_of_longer_ranking_regardless_of_row_order(spark, awkward_dir):
    ratings = load_ratings(spark, awkward_dir)
    profiles = load_profiles(spark, awkward_dir)
    top_recs = recommend(shuffle_rows(ratings), shuffle_rows(profiles), n=7)
    assert_same_rows(top_recs, recommend(ratings, profiles).filter("rank <= 7"))


def test_scores_are_within_user_rating_range(spark, small_dir):
    ratings = load_ratings(spark, small_dir)
    profiles = load_profiles(spark, small_dir)
    ranges = profiles.groupBy("user_id").agg(
        F.min("rating").alias("low"), F.max("rating").alias("high")
    )
    scores = recommender.predict_unseen(ratings, profiles).join(ranges, "user_id")
    assert scores.filter("score NOT BETWEEN low - 1e-9 AND high + 1e-9").isEmpty()


def test_similar_user_pairs_include_users_with_identical_histories(spark):
    movies = {
        **dict.fromkeys([5, -1, 9], set(range(20))),
        **dict.fromkeys([2, 7], set(range(1, 20))),
        3: set(range(10, 30)),
        **dict.fromkeys([11, 12], set(range(9))),
    }
    rows = [
        (user, movie, 3.0) for user, history in movies.items() for movie in history
    ] * 2
    jaccard_pairs = [
        (
            a,
            b,
            len(movies[a] & movies[b]),
            len(movies[a] & movies[b]) / len(movies[a] | movies[b]),
        )
        for a, b in combinations(
            sorted(user for user in movies if len(movies[user]) >= 10), 2
        )
    ]
    actual = collect_sorted(
        lookalikes.find_similar_user_pairs(make_ratings_df(spark, rows))
    )
    assert actual == [pair for pair in jaccard_pairs if pair[3] >= 0.8]
