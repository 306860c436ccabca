"""Explicit schemas for the input tables. Schema inference is never used on input data."""

from pyspark.sql.types import (
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

RATING = StructType(
    [
        StructField("user_id", LongType()),
        StructField("movie_id", LongType()),
        StructField("rating", DoubleType()),
        StructField("ts", LongType()),
    ]
)
MOVIE = StructType(
    [
        StructField("movie_id", LongType()),
        StructField("title", StringType()),
        StructField("genres", StringType()),
    ]
)
DELIVERY = StructType(
    [
        StructField("feed_id", LongType()),
        *RATING,
        StructField("arrived_at", TimestampType()),
    ]
)
LINE = StructType(
    [StructField("line_id", LongType()), StructField("line", StringType())]
)
FILE_LINE = StructType(
    [LINE["line_id"], StructField("file_name", StringType()), LINE["line"]]
)

TABLES = {
    "ratings": RATING,
    "movies": MOVIE,
    "profiles": RATING,
    "rating_feed": DELIVERY,
    "rating_lines": FILE_LINE,
    "movie_lines": LINE,
    "profile_lines": LINE,
}
