"""Find users who rated nearly the same movies, using MinHash (Broder, 1997).

Users with identical movie sets are first deduplicated to one representative, so each group needs
one signature and one comparison. Hashing only generates candidates; reported metrics are exact.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, explode, expr, greatest, least, lit

from reelwise.operators import matrix
from reelwise.operators.joins import lookup_join
from reelwise.operators.tiling import tiled_join, tiled_self_join
from reelwise.sources.workspace import materialize


def find_similar_user_pairs(
    ratings: DataFrame,
    min_jaccard: float = 0.8,
    min_movies: int = 10,
    bands: int = 16,
    band_width: int = 6,
) -> DataFrame:
    """Find pairs ``user_a < user_b`` whose movie sets have similarity of at least ``min_jaccard``.

    A pair with Jaccard similarity j is missed with probability (1 - j ** band_width) ** bands.
    With the defaults that is 0.8% at 0.8, 0.0005% at 0.9, and zero for identical sets.
    """
    cells = materialize(matrix.rated_cells(ratings))
    users = materialize(_fingerprint_users(cells, min_movies))
    representatives = users.filter(col("user_id") == col("kind"))
    histories = lookup_join(cells, representatives, "user_id").drop("user_id")

    candidates = materialize(
        _lsh_candidate_pairs(histories, min_jaccard, bands, band_width)
    )
    similar_pairs = materialize(
        _count_shared_movies(candidates, cells).filter(col("jaccard") >= min_jaccard)
    )
    return _exact_duplicate_pairs(users).unionByName(
        _expand_to_user_pairs(similar_pairs, users)
    )


def _fingerprint_users(cells: DataFrame, min_movies: int) -> DataFrame:
    """Return each user's ``size`` and ``kind`` (lowest id with the same 128-bit set fingerprint)."""
    hashes = [
        expr(f"bit_xor(xxhash64({seed}, movie_id)) AS half_{seed}") for seed in (0, 1)
    ]
    users = cells.groupBy("user_id").agg(count("*").alias("size"), *hashes)
    users = users.filter(col("size") >= min_movies)
    fingerprint = ["size", "half_0", "half_1"]
    representatives = users.groupBy(*fingerprint).agg(F.min("user_id").alias("kind"))
    return lookup_join(users, representatives, fingerprint).select(
        "user_id", "kind", "size"
    )


def _lsh_candidate_pairs(
    histories: DataFrame, min_jaccard: float, bands: int, band_width: int
) -> DataFrame:
    """Pair representatives that match on a full signature band and have similar set sizes."""
    minhashes = [
        f"min(xxhash64({seed}, movie_id))" for seed in range(bands * band_width)
    ]
    band_hashes = [
        expr(f"xxhash64({', '.join(minhashes[start : start + band_width])})")
        for start in range(0, len(minhashes), band_width)
    ]
    signatures = histories.groupBy("kind", "size").agg(
        array(*band_hashes).alias("keys")
    )
    buckets = materialize(
        signatures.select("kind", "size", explode("keys").alias("bucket"))
    )
    shared_buckets = buckets.groupBy("bucket").count().filter(col("count") > 1)
    collisions = materialize(
        lookup_join(buckets, materialize(shared_buckets), "bucket", "left_semi")
    )
    size_ratio = least("size_a", "size_b") / greatest("size_a", "size_b")
    candidates = tiled_self_join(collisions, ["bucket"], "kind").filter(
        size_ratio >= min_jaccard
    )
    return candidates.drop("bucket").distinct()


def _count_shared_movies(pairs: DataFrame, cells: DataFrame) -> DataFrame:
    """Count shared movies per candidate pair, shuffling only the candidates' histories."""
    cells_a, cells_b = (
        cells.withColumnRenamed("user_id", name) for name in ("kind_a", "kind_b")
    )
    candidate_cells_b = lookup_join(
        cells_b, pairs.select("kind_b").distinct(), "kind_b", "left_semi"
    )
    shared = lookup_join(
        lookup_join(cells_a, pairs, "kind_a"), candidate_cells_b, ["kind_b", "movie_id"]
    )
    counts = shared.groupBy(*pairs.columns).agg(count("*").alias("shared_movies"))
    union_size = col("size_a") + col("size_b") - col("shared_movies")
    return counts.withColumn("jaccard", col("shared_movies") / union_size)


def _exact_duplicate_pairs(users: DataFrame) -> DataFrame:
    pairs = tiled_self_join(
        users.withColumnRenamed("user_id", "user"), ["kind"], "user"
    )
    return pairs.select(
        "user_a",
        "user_b",
        col("size_a").alias("shared_movies"),
        lit(1.0).alias("jaccard"),
    )


def _expand_to_user_pairs(similar_pairs: DataFrame, users: DataFrame) -> DataFrame:
    """Expand pairs of representatives into pairs of the users they represent."""
    users_a, users_b = (
        users.select(col("kind").alias(group_column), col("user_id").alias(user_column))
        for group_column, user_column in (("kind_a", "first"), ("kind_b", "second"))
    )
    half_expanded = materialize(tiled_join(similar_pairs, users_a, ["kind_a"]))
    return tiled_join(half_expanded, users_b, ["kind_b"]).select(
        least("first", "second").alias("user_a"),
        greatest("first", "second").alias("user_b"),
        "shared_movies",
        "jaccard",
    )
