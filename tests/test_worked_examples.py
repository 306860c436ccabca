"""Test jobs on small synthetic datasets against hand-calculated results."""

from math import sqrt

import pytest

from reelwise.plans import archive, genres
from tests.support import collect_sorted, write_dataset

SECONDS_PER_DAY = 86_400
YEAR_1971 = 365 * SECONDS_PER_DAY

MOVIE_ROWS = [(1, "One", "A|B"), (2, "Two", "A"), (3, "Bare", None), (3, "Bare", "")]
# Movie 9 is not in the movies table, one row is duplicated, and the last row has a null rating.
RATING_ROWS = [
    (1, 1, 4.0, 0),
    (1, 1, 4.0, 0),
    (2, 2, 1.0, 10),
    (2, 2, 2.0, YEAR_1971),
    (2, 1, 1.0, YEAR_1971 + 1),
    (3, 2, 6.0, YEAR_1971),
    (3, 9, 3.0, YEAR_1971),
    (4, 1, None, 0),
]
SOURCE_TABLES = {"ratings": RATING_ROWS, "movies": MOVIE_ROWS}


def make_ratings(ratings_by_user):
    """Build rating rows with timestamp 0 from ``{user_id: {movie_id: rating}}``."""
    return [
        (user_id, *item, 0)
        for user_id, history in ratings_by_user.items()
        for item in history.items()
    ]


@pytest.fixture
def check(spark, tmp_path):
    def assert_job_output(job, expected, **tables):
        actual = collect_sorted(job(spark, write_dataset(tmp_path, **tables)))
        assert actual == [pytest.approx(row) for row in expected]

    return assert_job_output


def test_yearly_genre_leaders(check):
    expected = [
        ("A", 1970, 1, 1, 2, None),
        ("A", 1970, 2, 2, 1, None),
        ("A", 1971, 1, 2, 2, 2),
        ("A", 1971, 2, 3, 1, None),
        ("B", 1970, 1, 1, 2, None),
        ("B", 1971, 1, 2, 1, None),
    ]
    check(genres.yearly_genre_leaders, expected, **SOURCE_TABLES)


def test_top_movies_by_genre(check):
    # With the extra rating, the global mean is 26 / 8, so a prior weight of 25 adds 81.25 to each sum.
    movie_1 = (1, "One", 3, 90.25 / 28)
    movie_2 = (2, "Two", 4, 95.25 / 29)
    expected = [("A", 1, *movie_2), ("A", 2, *movie_1), ("B", 1, *movie_1)]
    check(
        genres.top_movies_by_genre,
        expected,
        ratings=[*RATING_ROWS, (5, 2, 5, 0)],
        movies=MOVIE_ROWS,
    )


def test_genre_year_totals(check):
    expected = [
        ("A", "1970", 3, 2, 3, 3 / 3),
        ("A", "1971", 3, 2, 3, 3 / 4),
        ("A", "all", 6, 3, 3, 6 / 7),
        ("B", "1970", 2, 1, 4, 2 / 3),
        ("B", "1971", 1, 1, 1, 1 / 4),
        ("B", "all", 3, 2, 3, 3 / 7),
    ]
    check(genres.genre_year_totals, expected, **SOURCE_TABLES)


def test_movie_rating_stats(check):
    expected = [
        (1, True, 3, 2, 3, sqrt(6 / 3), 4),
        (2, True, 3, 2, 3, sqrt(14 / 3), 2),
        (3, True, 0, 0, None, None, None),
        (9, False, 2, 2, 3.5, 0.5, 3.5),
    ]
    check(
        archive.movie_rating_stats,
        expected,
        ratings=[*RATING_ROWS, (5, 9, 4, 0)],
        movies=MOVIE_ROWS,
    )


def test_ratings_audit(check):
    expected = [
        ("genreless_movies", 1),
        ("incomplete_rows", 2),
        ("off_scale_rows", 2),
        ("rated_again_pairs", 1),
        ("repeated_movies", 1),
        ("repeated_rows", 14 - 6),
        ("unknown_movie_rows", 2),
        ("unrated_movies", 1),
    ]
    check(archive.ratings_audit, expected, ratings=RATING_ROWS * 2, movies=MOVIE_ROWS)


def test_rating_bursts(check):
    # Day 28 exactly meets the burst threshold (28 * 20 = 10 * 56). Day 29 is one rating short.
    ratings_by_day = {
        0: [(0, 1)] * 56,
        28: [(n, 4 + n % 2) for n in range(1, 21)],
        29: [(0, 1)] * 19,
    }
    ratings = [
        (user_id, 7, rating, day * SECONDS_PER_DAY)
        for day in ratings_by_day
        for user_id, rating in ratings_by_day[day]
    ]
    expected = [(7, 0, 56, 0, 1, 1), (7, 28, 20, 56, 4.5, 19)]
    check(archive.rating_bursts, expected, ratings=[*ratings, (1, 8, 3, 0)])


def test_rating_biases(check):
    # With a global mean of 3, movie bias m and user bias u converge where 26m = 2 - u and 11u = 2 - m.
    movie_bias, user_bias = 20 / 285, 50 / 285
    expected = [
        ("movie", 1, 1, 3 + movie_bias),
        ("movie", 2, 1, 3 - movie_bias),
        ("user", 1, 1, 3 + user_bias),
        ("user", 2, 1, 3 - user_bias),
    ]
    check(archive.rating_biases, expected, ratings=make_ratings({1: {1: 5}, 2: {2: 1}}))


def test_robust_movie_means(check):
    # At a mean of 1 + d, weighted residuals cancel if 2d / (0.25 + d^2) = (4 - d) / (0.25 + (4 - d)^2).
    ratings = make_ratings({1: {1: 1}, 2: {1: 1}, 3: {1: 5}})
    check(archive.robust_movie_means, [(1, 3, 7 / 3, 1.0311231)], ratings=ratings)


def test_user_history_pages(spark, tmp_path):
    data_dir = write_dataset(
        tmp_path, ratings=[(1, 5, 3.0, ts) for ts in range(102)] * 2
    )
    first_page, second_page = collect_sorted(
        archive.user_history_pages(spark, data_dir)
    )
    assert first_page == (1, 1, [(ts, 5, 3.0) for ts in range(101, 1, -1)])
    assert second_page == (1, 2, [(1, 5, 3.0), (0, 5, 3.0)])
