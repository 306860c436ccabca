"""End-to-end jobs that read CSV files and write text reports.

`leaderboard_from_files` and `recommendations_from_files` take file paths directly. The other
functions run them on the CSV exports archived as line tables in a data directory.
"""

from pyspark.sql import DataFrame, SparkSession

from reelwise.operators import catalogue, leaderboards, recommender, similarity
from reelwise.sources import csv_files, files, line_archive, reports
from reelwise.sources.csv_files import MOVIES_FILE, PERSONAL_FILE, RATINGS_FILE
from reelwise.sources.workspace import materialize, output_folder


def leaderboard_from_files(
    spark: SparkSession,
    ratings_file: str,
    movies_file: str,
    output_dir: str,
    board: str = "total",
    k: int = leaderboards.DEFAULT_TOP_K,
    strict: bool = False,
) -> DataFrame:
    """Write one of the genre leaderboards as a single text file, and return its rows."""
    files.require_absent(spark, output_dir)
    ratings = csv_files.read_ratings_csv(spark, ratings_file, strict)
    movies = csv_files.read_movies_csv(spark, movies_file, strict)
    top_users = materialize(leaderboards.leaderboard(ratings, movies, board, k))
    reports.write_leaderboard(top_users, output_dir, leaderboards.BOARD_METRICS[board])
    return top_users


def recommendations_from_files(
    spark: SparkSession,
    csv_dir: str,
    personal_file: str,
    output_dir: str,
    n: int = recommender.DEFAULT_TOP_N,
    k: int | None = None,
    opening_pairs_only: bool = False,
    plain_ascii: bool = True,
    strict: bool = False,
) -> DataFrame:
    """Write one user's top ``n`` recommendations as a text report, and return its rows.

    ``csv_dir`` contains ``ratings.csv`` and ``movies.csv``. If ``k`` is set, each movie is scored
    from only its ``k`` most similar profile movies. ``opening_pairs_only`` is a legacy mode: each
    user contributes one directed pair, from the movie on their first line to the movie on their
    second, and already rated movies are not excluded.
    """
    files.require_absent(spark, output_dir)
    profile = csv_files.read_profile_csv(spark, personal_file, strict)
    ratings = csv_files.read_ratings_csv(spark, f"{csv_dir}/{RATINGS_FILE}", strict)
    movies = csv_files.read_movies_csv(spark, f"{csv_dir}/{MOVIES_FILE}", strict)
    if opening_pairs_only:
        model = similarity.first_pair_similarities(ratings, "line_id")
    else:
        materialized_ratings = materialize(
            ratings.select("user_id", "movie_id", "rating")
        )
        model = similarity.similarities_from(materialized_ratings, profile)
    top_movies = recommender.recommend(
        model, profile, n, k, exclude_rated=not opening_pairs_only
    )
    with_titles = recommender.with_titles(
        top_movies, catalogue.deduplicate_movies(movies)
    ).drop("user_id")
    report = materialize(
        with_titles.withColumn("line", reports.recommendation_line(plain_ascii))
    )
    reports.write_recommendations(report, output_dir)
    return report


def top_users_with_total(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Report each genre's five most active users, with their total number of ratings."""
    return _write_archive_leaderboard(spark, data_dir, output_dir, "total")


def top_users_with_genre_mean(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Report each genre's five most active users, with their mean rating in that genre."""
    return _write_archive_leaderboard(spark, data_dir, output_dir, "genre_mean")


def top_users_with_overall_mean(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Report each genre's five most active users, with their mean rating over all movies."""
    return _write_archive_leaderboard(spark, data_dir, output_dir, "overall_mean")


def recommendation_report(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Report the top 50 unseen movies for the user in the personal ratings file."""
    return _write_archive_recommendations(
        spark, data_dir, output_dir, opening_pairs_only=False
    )


def recommend_as_written(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Report the top 50 movies in legacy mode, which pairs only each user's first two lines."""
    report = _write_archive_recommendations(
        spark, data_dir, output_dir, opening_pairs_only=True
    )
    return report.drop("line")


def _write_archive_leaderboard(
    spark: SparkSession, data_dir: str, output_dir: str | None, board: str
) -> DataFrame:
    csv_dir = line_archive.unpack(spark, data_dir, [RATINGS_FILE, MOVIES_FILE])
    ratings_file = f"{csv_dir}/{RATINGS_FILE}"
    movies_file = f"{csv_dir}/{MOVIES_FILE}"
    output_path = output_folder(spark, output_dir, f"leaderboard-{board}")
    return leaderboard_from_files(spark, ratings_file, movies_file, output_path, board)


def _write_archive_recommendations(
    spark: SparkSession, data_dir: str, output_dir: str | None, opening_pairs_only: bool
) -> DataFrame:
    export_files = [RATINGS_FILE, MOVIES_FILE, PERSONAL_FILE]
    ordered_files = [MOVIES_FILE, RATINGS_FILE] if opening_pairs_only else [MOVIES_FILE]
    csv_dir = line_archive.unpack(spark, data_dir, export_files, ordered_files)
    personal_file = f"{csv_dir}/{PERSONAL_FILE}"
    output_path = output_folder(spark, output_dir, "recommendations")
    return recommendations_from_files(
        spark,
        csv_dir,
        personal_file,
        output_path,
        opening_pairs_only=opening_pairs_only,
    )
