"""Tests that large inputs are split into bounded tasks and waves without changing results."""

import os
import random
from collections import Counter
from contextlib import contextmanager
from unittest.mock import patch
from uuid import uuid4

import numpy as np
import pytest
from pyspark.sql.functions import col, spark_partition_id

from reelwise.models import classifiers, communities, segments
from reelwise.operators import (
    co_ratings,
    graph,
    matrix,
    partners,
    per_user,
    tiling,
)
from reelwise.plans import (
    csv_reports,
    csv_reports_sql,
    genres,
    genres_sql,
)
from reelwise.sources import workspace
from reelwise.sources.dataset import load_movies, load_ratings
from reelwise.sources.workspace import materialize
from tests.support import (
    assert_same_rows,
    make_df,
    make_movies_df,
    make_ratings_df,
    run_sql,
    settings,
    collect_sorted,
)

NO_BROADCAST = {"spark.sql.autoBroadcastJoinThreshold": "-1"}


@contextmanager
def traffic(spark):
    """Yield a counter that is filled with the block's shuffled ``rows`` and ``bytes`` on exit."""
    sc = spark.sparkContext
    tag = uuid4().hex
    totals = Counter()
    sc.addJobTag(tag)
    try:
        yield totals
    finally:
        sc.removeJobTag(tag)
    jvm_sc, tracker = sc._jsc.sc(), sc.statusTracker()
    jvm_sc.listenerBus().waitUntilEmpty()
    jobs = map(tracker.getJobInfo, jvm_sc.statusTracker().getJobIdsForTag(tag))
    for stage_id in {stage_id for job in jobs for stage_id in job.stageIds}:
        if tracker.getStageInfo(stage_id):
            stage = jvm_sc.statusStore().lastStageAttempt(stage_id)
            totals.update(
                rows=stage.shuffleWriteRecords(), bytes=stage.shuffleWriteBytes()
            )


def make_scattered_ratings(spark, users, each, movies):
    rng = random.Random(0)
    rows = [
        (user, movie, rng.randrange(1, 11) / 2, rng.randrange(1_000))
        for user in range(users)
        for movie in rng.sample(range(movies), each)
    ]
    return materialize(make_ratings_df(spark, rows))


@pytest.fixture
def in_pieces():
    """Force even a small dataset to be split into multiple tiles, salt buckets and waves."""
    with (
        patch.object(tiling, "STRIP_ROWS", 7),
        patch.object(partners, "_LANE_MATCHES", 40),
        patch.object(partners, "wave_count", lambda matches: 2),
    ):
        yield


def test_heavy_user_with_small_share_of_pairs_is_not_dominant(spark):
    cells = make_scattered_ratings(spark, users=20, each=200, movies=5_000).select(
        *matrix.CELL_KEYS
    )
    crawler = spark.range(10_000, 10_300).selectExpr("-1L", "id")
    assert (
        co_ratings.split_skewed_users(materialize(cells.union(crawler)), 2).dominant
        is None
    )


def test_hot_movie_pairs_are_distributed_across_tasks(spark):
    cells = spark.range(4_000).selectExpr(
        "id DIV 2 AS user_id", "id % 2 * id AS movie_id"
    )
    with patch.object(partners, "_LANE_MATCHES", 40):
        sizes = (
            co_ratings.build_ordered_pairs(cells)
            .groupBy(spark_partition_id())
            .count()
            .collect()
        )
    assert sum(row[1] for row in sizes) == 2_000 and max(row[1] for row in sizes) < 700


def test_iteration_keeps_only_input_and_final_state(spark):
    states = [materialize(spark.range(3))]

    def step(state):
        states.append(materialize(state.selectExpr("id + 1 AS id")))
        return states[-1]

    assert collect_sorted(workspace.repeated(step, states[0], 3)) == [(3,), (4,), (5,)]
    on_disk = [
        os.path.exists(state.inputFiles()[0].removeprefix("file://"))
        for state in states
    ]
    assert on_disk == [True, False, False, True]


@pytest.fixture
def spread_out():
    """Force the repartitioning used for large inputs, treating positive odd user IDs as hot."""

    def fake_spread(ratings):
        hot_users = (
            ratings.select("user_id").filter("user_id % 2 = 1").distinct().collect()
        )
        return per_user.Spread(5, [row.user_id for row in hot_users])

    with patch.object(per_user.Spread, "of", side_effect=fake_spread) as mock_spread:
        yield
    assert mock_spread.called


def test_task_count_scales_with_input_and_hot_user_is_split(spark):
    ratings = spark.range(0, 600_000, numPartitions=50).selectExpr(
        "if(id % 2 = 0, 0, id) AS user_id", "0L AS movie_id"
    )
    with patch.object(per_user, "ROWS_PER_TASK", 30_000):
        spread = per_user.Spread.of(ratings)
    assert 15 < spread.tasks < 25 and spread.hot_users == [0]
    df = spread.expanded(
        ratings, make_df(spark, [(0, "Heist")], "movie_id long, genre string")
    )
    sizes = [row[1] for row in df.groupBy(spark_partition_id()).count().collect()]
    assert sum(sizes) == 600_000 and max(sizes) < 100_000


def test_repartitioning_preserves_nested_leaderboards(spark, awkward_dir, spread_out):
    expected = run_sql(awkward_dir, genres_sql.NESTED_LEADERBOARDS)
    assert_same_rows(genres.nested_leaderboards(spark, awkward_dir), expected)


def test_k_core_does_not_reshuffle_core_on_every_iteration(spark):
    core = [(user, movie) for user in range(100) for movie in range(100)]
    tail = [(100 + i, 99 + i + offset) for i in range(4) for offset in (0, 1)]
    cells = materialize(make_df(spark, core + tail, "user_id long, movie_id long"))
    with settings(spark, NO_BROADCAST), traffic(spark) as shuffle_metrics:
        assert collect_sorted(graph.k_core(cells, min_ratings=2)) == core
    assert 0 < shuffle_metrics["rows"] < 4 * len(core)


def test_repartitioning_preserves_activity_quantiles(spark, awkward_dir, spread_out):
    actual = genres.approx_activity_quantiles(spark, awkward_dir)
    with patch.object(per_user.Spread, "of", return_value=per_user.Spread()):
        assert_same_rows(actual, genres.approx_activity_quantiles(spark, awkward_dir))


def test_repartitioning_preserves_genre_user_stats(spark, awkward_dir, spread_out):
    expected = run_sql(awkward_dir, genres_sql.GENRE_USER_STATS)
    assert_same_rows(genres.genre_user_stats(spark, awkward_dir), expected)


def test_repartitioning_preserves_genre_suggestions(spark, awkward_dir, spread_out):
    tables = load_ratings(spark, awkward_dir), load_movies(spark, awkward_dir)
    held_out = col("movie_id") % 5 == 0
    actual = classifiers.suggest_genres(*tables, held_out)
    with patch.object(per_user.Spread, "of", return_value=per_user.Spread()):
        assert_same_rows(actual, classifiers.suggest_genres(*tables, held_out))


def test_repartitioning_preserves_yearly_genre_leaders(spark, awkward_dir, spread_out):
    expected = run_sql(awkward_dir, genres_sql.YEARLY_GENRE_LEADERS)
    assert_same_rows(genres.yearly_genre_leaders(spark, awkward_dir), expected)


def test_repartitioning_preserves_top_users_with_total(spark, awkward_dir, spread_out):
    expected = run_sql(awkward_dir, csv_reports_sql.TOP_USERS_WITH_TOTAL)
    assert_same_rows(csv_reports.top_users_with_total(spark, awkward_dir), expected)


def test_repartitioning_preserves_top_user_per_genre(spark, awkward_dir, spread_out):
    expected = run_sql(awkward_dir, genres_sql.TOP_USER_PER_GENRE)
    assert_same_rows(genres.top_user_per_genre(spark, awkward_dir), expected)


def test_repartitioning_preserves_top_users_by_genre(spark, awkward_dir, spread_out):
    expected = run_sql(awkward_dir, genres_sql.TOP_USERS_BY_GENRE)
    assert_same_rows(genres.top_users_by_genre(spark, awkward_dir), expected)


def test_repartitioning_preserves_genre_year_totals(spark, awkward_dir, spread_out):
    expected = run_sql(awkward_dir, genres_sql.GENRE_YEAR_TOTALS)
    assert_same_rows(genres.genre_year_totals(spark, awkward_dir), expected)


def test_hot_movie_threshold_does_not_change_communities(spark):
    ratings = make_scattered_ratings(spark, users=40, each=3, movies=30)
    with patch.object(communities, "_HOT_DEGREE", 4):
        actual = communities.detect_movie_communities(ratings, passes=(1,))
    assert_same_rows(actual, communities.detect_movie_communities(ratings, passes=(1,)))


def test_repartitioning_preserves_genre_vectors(spark, spread_out):
    ratings = make_ratings_df(
        spark, [(user, movie, 3.0) for user in (1, 2) for movie in (7, 7, 8)]
    )
    axes = make_df(spark, [(7, 1), (7, 2), (8, 1), (8, 3)], "movie_id long, axis long")
    vectors = collect_sorted(
        segments._build_genre_vectors(ratings, axes, dimensions=3, min_movies=2)
    )
    assert vectors == [(user, 2, [0.5, 0.25, 0.25]) for user in (1, 2)]


def test_bias_features_match_for_hot_and_regular_users(spark, spread_out):
    stars = {7: 5.0, 8: 3.0, 9: 1.0}
    ratings = make_ratings_df(
        spark, [(user, *item) for user in (1, 2) for item in stars.items()]
    )
    movies = make_movies_df(spark, [(7, "Seven", "Heist|Quest"), (8, "Eight", "Heist")])
    features = classifiers._build_bias_features(ratings.drop("ts"), movies, mean=3.0)
    biases = [(7, 0.5, -0.3, -0.2625), (8, 0.0, 0.0, 0.375), (9, -0.5, 0.3, 0.3)]
    actual = collect_sorted(
        features, *matrix.CELL_KEYS, "movie_lean", "user_lean", "genre_lean"
    )
    np.testing.assert_allclose(
        actual, [(user, *row) for user in (1, 2) for row in biases]
    )


def test_repartitioning_preserves_top_users_with_genre_mean(
    spark, awkward_dir, spread_out
):
    expected = run_sql(awkward_dir, csv_reports_sql.TOP_USERS_WITH_GENRE_MEAN)
    assert_same_rows(
        csv_reports.top_users_with_genre_mean(spark, awkward_dir), expected
    )
