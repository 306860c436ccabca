"""Dense clusters of near-duplicates that are too large for a cell and need no pairwise search.

By the triangle inequality, two vectors are linked if both are within half the threshold angle of
the same centroid. Links within a cluster can therefore be counted without generating its pairs.
"""

import math

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from reelwise.operators.joins import lookup_join

NO_CLUSTER = -1

# Minimum sampled members per cluster, so the sample size bounds the number of centroids.
_MIN_CLUSTER_SAMPLES = 16
_VECTORS_PER_BATCH = 256
# Well above the rounding error of a double-precision cosine.
_COSINE_MARGIN = 1e-9


def find_centres(sample: np.ndarray, threshold: float, min_size: float) -> np.ndarray:
    """Find unit centroids with at least ``min_size`` sampled unit vectors each, densest first."""
    min_size = max(min_size, _MIN_CLUSTER_SAMPLES)
    batches = np.array_split(sample, math.ceil(len(sample) / _VECTORS_PER_BATCH))
    degrees = np.concatenate(
        [(batch @ sample.T >= threshold).sum(axis=1) for batch in batches]
    )
    is_unassigned = np.ones(len(sample), bool)
    is_seed = degrees >= min_size
    centroids = []
    while is_seed.any():
        seed = (degrees * is_seed).argmax()
        is_neighbour = is_unassigned & (sample @ sample[seed] >= threshold)
        is_neighbour[seed] = True
        centroid = sample[is_neighbour].sum(axis=0, dtype=np.float64)
        centroid /= np.linalg.norm(centroid)
        is_member = is_unassigned & (sample @ centroid >= _min_member_cosine(threshold))
        if is_member.sum() >= min_size:
            centroids.append(centroid)
            is_unassigned &= ~is_member
        is_seed &= is_unassigned & ~is_neighbour
    return np.array(centroids).reshape(-1, sample.shape[1])


def assign_clusters(
    unit_vectors: np.ndarray, centroids: np.ndarray, threshold: float
) -> np.ndarray:
    """Return the index of the first centroid in range of each unit vector, or `NO_CLUSTER`."""
    if not len(centroids):
        return np.full(len(unit_vectors), NO_CLUSTER)
    is_member = unit_vectors @ centroids.T >= _min_member_cosine(threshold)
    return np.where(is_member.any(axis=1), is_member.argmax(axis=1), NO_CLUSTER)


def links_within_clusters(nodes: DataFrame) -> DataFrame:
    """Summarise the links between all nodes with the same ``crowd`` and ``dimensions``."""
    cluster_keys = ["dimensions", "crowd"]
    members = nodes.filter(col("crowd") != NO_CLUSTER).select(
        *cluster_keys, "node", "copies"
    )
    clusters = members.groupBy(*cluster_keys).agg(
        F.min("node").alias("root"), F.sum("copies").alias("total")
    )
    linked = lookup_join(members, clusters, cluster_keys).filter("total > copies")
    return linked.selectExpr("node", "root", "total - copies AS links")


def _min_member_cosine(threshold: float) -> float:
    return math.sqrt((1 + threshold) / 2) + _COSINE_MARGIN
