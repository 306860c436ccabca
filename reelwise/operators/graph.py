"""Graph algorithms over ratings and movie-to-movie edges.

Every step is a join followed by a partial aggregation, so a node's neighbours are never collected
in one task. State is written to shared storage between steps.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit, when

from reelwise.operators import audiences, matrix
from reelwise.operators.co_ratings import PAIR_KEYS
from reelwise.operators.joins import kept_in_place, lookup_join, filter_by_keys
from reelwise.sources.workspace import checkpoint_state, materialize

_STEPS_PER_CHECKPOINT = 5


def k_core(cells: DataFrame, min_ratings: int = 5) -> DataFrame:
    """Return the largest subset of cells where every user and movie has at least ``min_ratings``.

    Users and movies below the threshold are removed iteratively until none remain. Each iteration
    rewrites only the degrees. It also scans the cells, which should be materialized, and filters
    them to the nodes being removed before the shuffle.
    """
    node_keys = ["is_user", "id"]
    edges = cells.selectExpr(
        "stack(2, true, user_id, movie_id, false, movie_id, user_id) AS (is_user, id, other)"
    )
    degrees = materialize(edges.groupBy(*node_keys).agg(count("*").alias("degree")))
    is_low_degree = col("degree") < min_ratings
    while not degrees.filter(is_low_degree).isEmpty():
        decrements = (
            filter_by_keys(edges, degrees.filter(is_low_degree).select(*node_keys))
            .groupBy((~col("is_user")).alias("is_user"), col("other").alias("id"))
            .agg(count("*").alias("lost"))
        )
        new_degree = col("degree") - coalesce("lost", lit(0))
        remaining_nodes = degrees.filter(~is_low_degree).join(
            decrements, node_keys, "left"
        )
        degrees = materialize(
            remaining_nodes.select(*node_keys, new_degree.alias("degree"))
        )

    users = degrees.filter(col("is_user")).select(col("id").alias("user_id"))
    movies = degrees.filter(~col("is_user")).select(col("id").alias("movie_id"))
    core_cells = lookup_join(
        lookup_join(cells, users, "user_id", "left_semi"),
        movies,
        "movie_id",
        "left_semi",
    )
    return core_cells.select(*cells.columns)


def component_roots(edges: DataFrame) -> DataFrame:
    """Reduce (lower id, higher id) edges to (root, node), rooted at each component's lowest id.

    This alternates the large-star and small-star steps of Kiveris et al. (SoCC 2014). A chain of
    n nodes takes about log n iterations, whereas label propagation would take n.
    """
    stars = materialize(edges.toDF(*PAIR_KEYS))
    while not _is_star_forest(stars):
        stars = materialize(_small_star(materialize(_large_star(stars))))
    return stars.toDF(*edges.columns)


def audience_clusters(
    ratings: DataFrame, min_users: int = 3, overlap_denominator: int = 5
) -> DataFrame:
    """Find connected components of movies sharing at least ``1 / overlap_denominator`` of raters."""
    cells = materialize(matrix.rated_cells(ratings))
    overlaps = audiences.overlaps(cells, min_users)
    is_edge = col("shared_users") * overlap_denominator >= audiences.either_users()
    roots = component_roots(overlaps.filter(is_edge).select(*PAIR_KEYS))
    members = (
        cells.select("movie_id")
        .distinct()
        .join(roots.withColumnRenamed("movie_b", "movie_id"), "movie_id", "left")
        .select("movie_id", coalesce("movie_a", "movie_id").alias("cluster_id"))
    )
    non_root_counts = roots.groupBy(col("movie_a").alias("cluster_id")).count()
    size = coalesce("count", lit(0)) + 1
    return lookup_join(members, non_root_counts, "cluster_id", "left").select(
        "movie_id", "cluster_id", size.alias("cluster_size")
    )


def neighbour_pagerank(
    neighbours: DataFrame, movies: DataFrame, steps: int = 20, damping: float = 0.85
) -> DataFrame:
    """Compute ``pagerank`` for the distinct ``movies``, with an edge from each to its neighbours.

    Similarity is symmetric, so a dangling node has no incoming edges either. The rank that these
    nodes redistribute is therefore known in advance, and no step needs an action to compute it.
    """
    weight = 1 / count("*").over(Window.partitionBy("movie_a"))
    # Zero-weight self-loops keep movies without incoming edges in the result.
    self_loops = movies.selectExpr("movie_id", "movie_id AS target", "0.0D AS share")
    edges = materialize(self_loops.union(neighbours.select(*PAIR_KEYS, weight)))
    nodes = edges.groupBy("movie_id").agg((F.max("share") == 0).alias("is_isolated"))
    node_count, isolated_count = nodes.selectExpr(
        "greatest(count(*), 1)", "count_if(is_isolated)"
    ).first()
    incoming_rank = F.sum(col("pagerank") * col("share"))

    base_rank = 1 / node_count
    ranks = nodes.select("movie_id", lit(base_rank).alias("pagerank"))
    with kept_in_place(edges, "movie_id") as join_edges:
        for step in range(1, steps + 1):
            base_rank = (
                1 - damping + damping * isolated_count * base_rank
            ) / node_count
            targets = join_edges(ranks).groupBy(col("target").alias("movie_id"))
            ranks = targets.agg((base_rank + damping * incoming_rank).alias("pagerank"))
            if step % _STEPS_PER_CHECKPOINT == 0 or step == steps:
                ranks = checkpoint_state(ranks)
    return ranks


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every movie with a lower-id neighbour has exactly one edge."""
    endpoints = edges.selectExpr(
        "stack(2, movie_a, false, movie_b, true) AS (movie_id, has_lower)"
    )
    nodes = endpoints.groupBy("movie_id").agg(
        (F.max("has_lower") & (count("*") > 1)).alias("open")
    )
    return nodes.filter("open").isEmpty()


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each movie's higher-id neighbours to the lowest id among it and its neighbours."""
    return (
        lookup_join(
            edges,
            _lowest_neighbours(edges).toDF("movie_a", "lowest"),
            "movie_a",
            "left",
        )
        .select(coalesce("lowest", "movie_a").alias("movie_a"), "movie_b")
        .distinct()
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each movie and its lower-id neighbours to the lowest id among them."""
    is_lowest = col("movie_a") == col("lowest")
    child = when(is_lowest, col("movie_b")).otherwise(col("movie_a"))
    return (
        lookup_join(edges, _lowest_neighbours(edges), "movie_b")
        .select(col("lowest").alias("movie_a"), child.alias("movie_b"))
        .distinct()
    )


def _lowest_neighbours(edges: DataFrame) -> DataFrame:
    return edges.groupBy("movie_b").agg(F.min("movie_a").alias("lowest"))
