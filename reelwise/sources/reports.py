"""Human-readable text reports. They contain only top-k lists, so each is a single file."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    collect_list,
    format_string,
    lit,
    sort_array,
    struct,
)
from pyspark.sql.types import DoubleType

from reelwise.functions.text import remove_non_ascii, python_literal, format_rank_line

# The first line of every recommendation report.
RECOMMENDATION_HEADING = "Movies recommended for you:"


def leaderboard_lines(leaderboard: DataFrame, metric: str | None = None) -> DataFrame:
    """Format one ``line`` per ``genre``, such as ``('Heist', [('7', (12, 3.5)), ...])``.

    Entries are ordered by rank and contain the user ID, rating count and ``metric`` column.
    Without a metric, an entry is just ``('7', 12)``.
    """
    if metric is None:
        entry = format_string("('%d', %d)", "user_id", "genre_count")
    elif leaderboard.schema[metric].dataType == DoubleType():
        entry = format_string("('%d', (%d, %.1f))", "user_id", "genre_count", metric)
    else:
        entry = format_string("('%d', (%d, %d))", "user_id", "genre_count", metric)
    entries = sort_array(collect_list(struct("rank", entry.alias("text"))))["text"]
    genre = python_literal(col("genre"))
    line = format_string("(%s, [%s])", genre, array_join(entries, ", "))
    return leaderboard.groupBy("genre").agg(line.alias("line"))


def write_leaderboard(
    leaderboard: DataFrame, path: str, metric: str | None = None
) -> None:
    """Write a leaderboard to a new directory as a single text file, sorted by genre."""
    _write_single_file(
        leaderboard_lines(leaderboard.repartition(1), metric), "genre", path
    )


def recommendation_line(ascii_only: bool = True) -> Column:
    """Format a ranked movie as a report line, falling back to its ID if the title is null."""
    label = coalesce("title", col("movie_id").cast("string"))
    return format_rank_line("rank", remove_non_ascii(label) if ascii_only else label)


def write_recommendations(
    lines: DataFrame, path: str, heading: str = RECOMMENDATION_HEADING
) -> None:
    """Write a heading and one user's recommendations (``rank``, ``line``) to a new directory."""
    heading_df = lines.sparkSession.range(1).select(
        lit(0).alias("rank"), lit(heading).alias("line")
    )
    _write_single_file(
        heading_df.unionByName(lines.select("rank", "line")), "rank", path
    )


def _write_single_file(lines: DataFrame, sort_col: str, path: str) -> None:
    lines.repartition(1).sortWithinPartitions(sort_col).select("line").write.text(path)
