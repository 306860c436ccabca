"""Classifiers that predict whether a user will like a movie and which genre a movie belongs to."""

from collections.abc import Callable

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    collect_list,
    count,
    lit,
    log1p,
    mode,
    when,
    zeroifnull,
)

from reelwise.functions.numeric import rounded_desc, clamp_rating
from reelwise.operators import catalogue
from reelwise.operators.audiences import LIKED_FROM
from reelwise.operators.joins import lookup_join
from reelwise.operators.matrix import CELL_KEYS
from reelwise.operators.per_user import Spread
from reelwise.operators.ranking import top_k
from reelwise.sources.workspace import materialize

# Tokens of the genres field that do not name a genre.
GENRE_PLACEHOLDERS = ["", "(none given)"]

# Pseudo-count that shrinks statistics based on few ratings towards their prior.
_PRIOR_WEIGHT = 3


def predict_like_probabilities(
    training: DataFrame, cells: DataFrame, movies: DataFrame
) -> DataFrame:
    """Predict the ``probability`` of at least 4 stars for each user-movie pair in ``cells``.

    Fits a logistic regression on movie, user and user-genre bias features from ``training``.
    Only the ids of ``cells`` are read, so their ratings cannot leak.
    """
    training = training.withColumn("rating", clamp_rating("rating"))
    liked = (col("rating") >= LIKED_FROM).cast("double")
    mean, like_rate = training.agg(avg("rating"), avg(liked)).first()
    if like_rate in (None, 0, 1):
        fallback_probability = 0.5 if like_rate is None else like_rate
        return cells.select(*CELL_KEYS, lit(fallback_probability).alias("probability"))

    rows = training.select(*CELL_KEYS, "rating").union(
        cells.select(*CELL_KEYS, lit(None))
    )
    features = array(
        "movie_lean",
        "user_lean",
        "genre_lean",
        log1p("movie_support"),
        log1p("user_support"),
    )
    examples = _build_bias_features(rows, movies, mean).withColumns(
        {"features": array_to_vector(features), "label": liked}
    )
    regression = LogisticRegression(maxIter=20, regParam=1e-4, tol=1e-4)
    model = regression.fit(examples.filter(col("label").isNotNull()))
    predictions = model.transform(examples.filter(col("label").isNull()))
    return predictions.select(
        *CELL_KEYS, vector_to_array("probability")[1].alias("probability")
    )


def suggest_genres(
    ratings: DataFrame, movies: DataFrame, is_held_out: Column
) -> DataFrame:
    """Predict a ``genre`` for each rated movie that has none or whose id matches ``is_held_out``.

    Each rater votes with the genre distribution of the training movies they rated, and the genre
    furthest above its baseline share is chosen. Movies without votes fall back to the most
    frequent training genre.
    """
    spread = Spread.of(ratings)
    cells = materialize(spread.rated_cells(ratings))
    labels = catalogue.movie_genres(movies).filter(
        ~col("genre").isin(GENRE_PLACEHOLDERS)
    )
    rated_movies = materialize(
        cells.select("movie_id").distinct().join(labels, "movie_id", "left")
    )
    is_labelled = col("genre").isNotNull()
    training = rated_movies.filter(is_labelled & ~is_held_out)
    targets = rated_movies.filter(~is_labelled | is_held_out).select(
        "movie_id", is_labelled.alias("held_out")
    )
    targets = targets.distinct()

    distributions = materialize(_genre_distributions(cells, training, spread))
    target_raters = spread.with_movies(cells, targets, "left_semi")
    votes = (
        spread.with_users(target_raters, distributions)
        .groupBy("movie_id", "genre")
        .agg(F.sum("share").alias("votes"))
    )
    baseline_share = F.sum("weight") / distributions.select(F.sum("weight")).scalar()
    baselines = distributions.groupBy("genre").agg(baseline_share.alias("usual_share"))
    total_votes = F.sum("votes").over(Window.partitionBy("movie_id"))
    excess_votes = col("votes") - col("usual_share") * total_votes
    genre_scores = lookup_join(votes, baselines, "genre").withColumn(
        "excess", excess_votes
    )
    top_genres = top_k(genre_scores, ["movie_id"], [rounded_desc("excess"), "genre"], 1)

    fallback_genre = training.select(mode("genre", deterministic=True)).scalar()
    return targets.join(top_genres, "movie_id", "left").select(
        "movie_id", "held_out", coalesce("genre", fallback_genre).alias("genre")
    )


def _build_bias_features(rows: DataFrame, movies: DataFrame, mean: float) -> DataFrame:
    """Add leave-one-out movie, user and user-genre biases relative to the global ``mean``."""
    spread = Spread.of(rows)
    deviation = col("rating") - mean
    genres = catalogue.movie_genres(movies).groupBy("movie_id")
    totals = rows.groupBy("movie_id").agg(*_sum_and_count(deviation))
    movie_stats = totals.join(
        genres.agg(collect_list("genre").alias("genres")), "movie_id", "left"
    )

    def with_movie_bias(df: DataFrame) -> DataFrame:
        with_bias = _with_leave_one_out_bias(df, deviation, lit(0.0), "movie")
        return with_bias.withColumn("surprise", deviation - col("movie_lean"))

    regular_rows = spread.dealt(
        spread.with_movies(rows.filter(~spread.is_hot()), movie_stats, "left")
    )
    features = _with_user_biases(with_movie_bias(regular_rows), _with_window_totals)
    if spread.hot_users:
        hot_rows = materialize(
            spread.with_movies(rows.filter(spread.is_hot()), movie_stats, "left")
        )
        features = features.unionByName(
            _with_user_biases(with_movie_bias(hot_rows), _with_joined_totals)
        )
    return materialize(features)


def _with_user_biases(
    rows: DataFrame, with_totals: Callable[..., DataFrame]
) -> DataFrame:
    """Add the user bias, and the user-genre bias averaged over each row's ``genres``."""
    residual = col("surprise")
    user_bias = col("user_lean")
    rows = _with_leave_one_out_bias(
        with_totals(rows, residual, "user_id"), residual, lit(0.0), "user"
    )
    rows = rows.selectExpr("*", "posexplode_outer(genres) AS (place, genre)").drop(
        "genres"
    )
    rows = _with_leave_one_out_bias(
        with_totals(rows, residual, "user_id", "genre"), residual, user_bias, "genre"
    )
    genre_bias = when(col("genre").isNotNull(), col("genre_lean"))
    mean_genre_bias = coalesce(
        avg(genre_bias).over(Window.partitionBy(*CELL_KEYS)), user_bias
    )
    features = rows.withColumn("genre_lean", mean_genre_bias).filter(
        zeroifnull("place") == 0
    )
    return features.drop("place", "genre", "genre_support", "surprise")


def _sum_and_count(value: Column) -> list[Column]:
    return [F.sum(value).alias("_sum"), count(value).alias("_count")]


def _with_window_totals(rows: DataFrame, value: Column, *group: str) -> DataFrame:
    """Add group totals using a window, for groups that are already in a single partition."""
    window = Window.partitionBy(*group)
    return rows.withColumns(
        {"_sum": F.sum(value).over(window), "_count": count(value).over(window)}
    )


def _with_joined_totals(rows: DataFrame, value: Column, *group: str) -> DataFrame:
    """Add group totals by aggregating and joining back, for groups too large for one task."""
    return lookup_join(
        rows, rows.groupBy(*group).agg(*_sum_and_count(value)), group, "left"
    )


def _with_leave_one_out_bias(
    rows: DataFrame, value: Column, prior: Column, prefix: str
) -> DataFrame:
    """Replace group totals with the smoothed leave-one-out mean of ``value`` and its support.

    Excluding a row's own value keeps features consistent between training and prediction rows.
    """
    sum_of_others = zeroifnull("_sum") - zeroifnull(value)
    support = col("_count") - value.isNotNull().cast("long")
    bias = (sum_of_others + _PRIOR_WEIGHT * prior) / (support + _PRIOR_WEIGHT)
    with_bias = rows.withColumns({f"{prefix}_lean": bias, f"{prefix}_support": support})
    return with_bias.drop("_sum", "_count")


def _genre_distributions(
    cells: DataFrame, labels: DataFrame, spread: Spread
) -> DataFrame:
    """Compute each user's movie ``weight`` per genre and its smoothed ``share`` of their total.

    Window partitions here and in `suggest_genres` hold only one row per genre.
    """
    genre_fractions = labels.withColumn(
        "part", 1 / count("*").over(Window.partitionBy("movie_id"))
    )
    weights = spread.sums(
        spread.expanded(cells, genre_fractions), ["genre"], {"weight": col("part")}
    )
    total_weight = F.sum("weight").over(Window.partitionBy("user_id"))
    return weights.withColumn("share", col("weight") / (total_weight + _PRIOR_WEIGHT))
