"""Tests that check ML model components against brute-force results on synthetic data."""

import numpy as np
import pytest
from pyspark.sql.functions import col, when

from reelwise.models import classifiers, communities
from reelwise.operators.ranking import top_k
from reelwise.sources.dataset import load_movies, load_ratings
from reelwise.sources.workspace import materialize
from tests.support import (
    assert_same_rows,
    make_df,
    make_movies_df,
    make_ratings_df,
    collect_sorted,
)


def make_search_inputs(spark, queries, items, limits):
    query_rows = [
        (i, vector.tolist(), k) for (i, vector), k in zip(enumerate(queries), limits)
    ]
    return (
        make_df(spark, query_rows, "query long, vector array<double>, wanted int"),
        materialize(
            make_df(spark, enumerate(items.tolist()), "item long, vector array<double>")
        ),
    )


def collect_top_values(matches, value_col, order_by, limits):
    ranked = top_k(matches, ["query"], [order_by], max(limits))
    return [
        v
        for query, rank, v in collect_sorted(ranked, "query", "rank", value_col)
        if rank <= limits[query]
    ]


def test_held_out_genres_do_not_leak(spark, awkward_dir):
    ratings = load_ratings(spark, awkward_dir)
    movies = load_movies(spark, awkward_dir)
    held_out = col("movie_id") % 5 == 0
    relabelled = movies.withColumn(
        "genres", when(held_out, "Secret").otherwise(col("genres"))
    )
    original_predictions, relabelled_predictions = (
        classifiers.suggest_genres(ratings, catalogue, held_out).drop("held_out")
        for catalogue in (movies, relabelled)
    )
    assert_same_rows(original_predictions, relabelled_predictions)


def test_suggested_genre_is_null_without_training_labels(spark):
    ratings = make_ratings_df(spark, [(1, 5, 3.0), (1, 6, 3.0)])
    movies = make_movies_df(
        spark, [(5, "Held out", "Heist"), (6, "Bare", "(none given)|")]
    )
    suggestions = classifiers.suggest_genres(ratings, movies, col("movie_id") == 5)
    assert collect_sorted(suggestions) == [(5, True, None), (6, False, None)]


def make_clustered_ratings(num_clusters, movies_per_cluster):
    """Generate ratings for clusters of users who each rate most of their cluster's movies."""
    rng = np.random.default_rng(3)
    return [
        (cluster * 1_000 + member, cluster * 100 + int(movie), 3.0, ts)
        for cluster in range(num_clusters)
        for member in range(30)
        for ts, movie in enumerate(
            rng.permutation(movies_per_cluster)[: movies_per_cluster - 2]
        )
    ]


def test_detects_planted_communities_and_their_top_genres(spark):
    bridges = [
        (-1, 0, 3.0),
        (-1, 100, 3.0),
        (-2, 101, 3.0),
        (-2, 201, 3.0),
        (-3, 999, 3.0),
    ]
    members = communities.detect_movie_communities(
        make_ratings_df(spark, make_clustered_ratings(3, 8) + bridges)
    )
    expected = [
        (label + movie, label, 8) for label in (0, 100, 200) for movie in range(8)
    ]
    assert collect_sorted(members) == [*expected, (999, 999, 1)]

    movies = make_movies_df(
        spark, [(0, "", "Heist|Quest|Heist"), (1, "", "Quest"), (1, "", "Quest")]
    )
    top_genres = communities.top_community_genres(members, movies)
    assert collect_sorted(top_genres) == [
        (0, 8, 1, "Quest", 2, 0.25),
        (0, 8, 2, "Heist", 1, 0.125),
    ]
