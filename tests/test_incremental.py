"""Tests that incremental results match a full rebuild despite batching, replays and failures."""

import shutil

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from reelwise.incremental.current_ratings import CurrentRatings
from reelwise.incremental.leaderboard import StoredLeaderboard
from reelwise.operators import leaderboards
from reelwise.plans import refresh_sql
from reelwise.sources.dataset import load_feed, load_movies, load_ratings
from reelwise.sources.tables import Table
from tests.support import (
    InjectedFailure,
    assert_same_rows,
    crash_before_write,
    run_sql,
)


@pytest.fixture
def archived(spark, awkward_dir):
    return load_ratings(spark, awkward_dir)


@pytest.fixture
def feed(spark, awkward_dir):
    return load_feed(spark, awkward_dir)


@pytest.fixture
def halves(feed):
    is_first = F.hash("ts", "rating") > 0
    return {"first": feed.filter(is_first), "second": feed.filter(~is_first)}


def test_current_ratings_do_not_depend_on_batching(
    spark, awkward_dir, archived, halves, tmp_path
):
    current = CurrentRatings(spark, str(tmp_path))
    current.load(archived, "archive")
    for batch_id, half in [
        ("second", "second"),
        ("first", "first"),
        ("sent again", "second"),
    ]:
        current.merge(halves[half], batch_id)
    assert_same_rows(
        current.read(), run_sql(awkward_dir, refresh_sql.UPSERT_LATEST_RATINGS)
    )


def test_leaderboard_recovers_after_crash(
    spark, awkward_dir, archived, feed, halves, tmp_path
):
    movies = load_movies(spark, awkward_dir)
    leaderboard = StoredLeaderboard(spark, str(tmp_path))
    leaderboard.apply(archived, movies, "archive")
    with crash_before_write(2), pytest.raises(InjectedFailure):
        leaderboard.apply(halves["first"], movies, "first")
    for batch_id in ("second", "first", "second"):
        leaderboard.apply(halves[batch_id], movies, batch_id)
    expected = leaderboards.leaderboard(archived.union(feed), movies, "total")
    assert_same_rows(leaderboard.read().select(*expected.columns), expected)
