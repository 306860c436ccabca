"""Jobs that load and validate CSV exports."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from reelwise.sources import csv_files, files, line_archive
from reelwise.sources.csv_files import MOVIES_FILE, RATINGS_FILE
from reelwise.sources.dataset import read_table, table_path
from reelwise.sources.tables import overwrite_table
from reelwise.sources.workspace import output_folder

_PARSERS = {
    "rating_lines": csv_files.parse_rating_lines,
    "movie_lines": csv_files.parse_movie_lines,
    "profile_lines": csv_files.parse_rating_lines,
}


def import_files(
    spark: SparkSession,
    csv_dir: str,
    output_dir: str,
    profiles_file: str | None = None,
    strict: bool = False,
) -> None:
    """Convert CSV files to Parquet tables in a new data directory for the table jobs.

    ``csv_dir`` contains ``ratings.csv`` and ``movies.csv``; ``profiles_file`` may contain any
    number of users. Rejected lines go to ``quarantine/<table>``, with their position and reason.
    """
    files.require_absent(spark, output_dir)
    inputs = {
        "ratings": (f"{csv_dir}/{RATINGS_FILE}", csv_files.parse_rating_lines),
        "movies": (f"{csv_dir}/{MOVIES_FILE}", csv_files.parse_movie_lines),
        "profiles": (profiles_file, csv_files.parse_rating_lines),
    }
    parsed_dfs = {
        name: parse(csv_files.read_lines(spark, path))
        for name, (path, parse) in inputs.items()
        if path
    }
    valid_dfs = {
        name: csv_files.accepted(df, strict) for name, df in parsed_dfs.items()
    }
    for name, df in parsed_dfs.items():
        valid_dfs[name].drop("line_id").write.parquet(table_path(output_dir, name))
        csv_files.rejected(df).write.parquet(f"{output_dir}/quarantine/{name}")


def read_ratings(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load the ratings CSV files into a typed table, skipping headers and malformed lines."""
    csv_dir = line_archive.unpack(spark, data_dir, [RATINGS_FILE])
    ratings = csv_files.read_ratings_csv(spark, f"{csv_dir}/{RATINGS_FILE}")
    return overwrite_table(
        ratings.drop("line_id"), output_folder(spark, output_dir, "ratings")
    )


def read_movies(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load the catalogue CSV file into a typed table, preserving commas and quotes in titles."""
    csv_dir = line_archive.unpack(spark, data_dir, [MOVIES_FILE])
    movies = csv_files.read_movies_csv(spark, f"{csv_dir}/{MOVIES_FILE}")
    return overwrite_table(
        movies.drop("line_id"), output_folder(spark, output_dir, "movies")
    )


def rejected_lines(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    strict: bool = False,
) -> DataFrame:
    """Quarantine the invalid lines from all three exports, with their rejection reasons.

    With ``strict``, raise if any lines were rejected, after writing them for inspection.
    """
    rejected_dfs = [
        csv_files.rejected(parse(read_table(spark, data_dir, source))).select(
            lit(source).alias("source"), "line_id", "line", "reason"
        )
        for source, parse in _PARSERS.items()
    ]
    path = output_folder(spark, output_dir, "quarantine")
    quarantine_df = overwrite_table(reduce(DataFrame.unionByName, rejected_dfs), path)
    if strict and (count := quarantine_df.count()):
        raise csv_files.RejectedLinesError(f"{count} lines were rejected; see {path}.")
    return quarantine_df
