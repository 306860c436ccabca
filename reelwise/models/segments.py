"""User segmentation based on the genre distribution of each user's rated movies."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    collect_list,
    explode,
    lit,
    map_from_entries,
    posexplode,
    sequence,
    struct,
    transform,
    when,
    zeroifnull,
)

from reelwise.operators import catalogue
from reelwise.operators.joins import lookup_join
from reelwise.operators.per_user import Spread
from reelwise.operators.ranking import with_position
from reelwise.sources.workspace import materialize


def fit_taste_segments(
    ratings: DataFrame, movies: DataFrame, num_segments: int = 8, min_movies: int = 5
) -> tuple[DataFrame, DataFrame]:
    """Fit k-means on the genre vectors of users with at least ``min_movies`` genre-tagged movies.

    Returns each user's ``segment``, and each segment's centroid as its mean ``share`` per genre.
    """
    genres = catalogue.movie_genres(movies)
    genre_index = materialize(
        with_position(genres.select("genre").distinct(), [], ["genre"], "axis")
    )
    genre_vectors = materialize(
        _build_genre_vectors(
            ratings,
            lookup_join(genres, genre_index, "genre"),
            genre_index.count(),
            min_movies,
        )
    )
    if genre_vectors.isEmpty():
        assignments = genre_vectors.withColumn("segment", lit(0))
    else:
        features = genre_vectors.withColumn("features", array_to_vector("mix"))
        kmeans = KMeans(
            k=num_segments, maxIter=20, tol=1e-3, seed=0, predictionCol="segment"
        )
        assignments = kmeans.fit(features).transform(features)

    centroids = (
        assignments.select("segment", posexplode("mix").alias("index", "share"))
        .groupBy("segment", (col("index") + 1).alias("axis"))
        .agg(avg("share").alias("share"))
        .join(genre_index, "axis")
    )
    return (
        assignments.select("user_id", "movie_count", "segment"),
        centroids.select("segment", "genre", "share"),
    )


def _build_genre_vectors(
    ratings: DataFrame, genres: DataFrame, dimensions: int, min_movies: int
) -> DataFrame:
    """Build each user's ``mix``: L1-normalised movie counts per genre. Axis 0 counts the movies."""
    movie_axes = genres.select(
        "movie_id", explode(array(lit(0), "axis")).alias("axis")
    ).distinct()
    spread = Spread.of(ratings)
    rated_axes = spread.expanded(spread.rated_cells(ratings), movie_axes)
    counts = spread.sums(rated_axes, ["axis"], {"count": lit(1)})
    users = counts.groupBy("user_id").agg(
        map_from_entries(collect_list(struct("axis", "count"))).alias("counts"),
        F.sum(when(col("axis") == 0, col("count"))).alias("movie_count"),
        F.sum(when(col("axis") > 0, col("count"))).alias("total"),
    )
    genre_vector = transform(
        sequence(lit(1), lit(dimensions)),
        lambda axis: zeroifnull(col("counts")[axis]) / col("total"),
    )
    active_users = users.filter(col("movie_count") >= min_movies)
    return active_users.select("user_id", "movie_count", genre_vector.alias("mix"))
