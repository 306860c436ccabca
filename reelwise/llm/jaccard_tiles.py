"""Candidate generation for the Jaccard join, partitioned into tiles of bounded size.

Each node is assigned to a bucket (``home``), and each bucket is hash-partitioned into blocks
(``strip``). A tile is a pair of blocks whose buckets share a prefix shingle.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    col,
    collect_list,
    count,
    explode,
    greatest,
    isnotnull,
    least,
    lit,
    pmod,
    sequence,
    struct,
    when,
    xxhash64,
)

from reelwise.llm.staging import stage_to_parquet
from reelwise.operators.co_ratings import canonicalise_pairs
from reelwise.operators.joins import lookup_join, repartition_for_fanout
from reelwise.operators.tiling import tiled_self_join

# Approximate cap on n-grams per block, so blocks of long documents get fewer nodes.
_SHINGLES_PER_BLOCK = 250_000
# Up to this many strips, processing all of a bucket's tiles is cheaper than pruning them.
_STRIP_COUNT_THRESHOLD = 8


def assign_home_buckets(prefixes: DataFrame) -> DataFrame:
    """Bucket the nodes that share a ``prefix`` shingle, and list those shingles as ``probes``.

    The bucket key is the node's most frequent prefix shingle, so near-duplicates span few buckets.
    """
    probes = prefixes.select(
        "node", "size", "copies", explode("prefix").alias("shingle")
    )
    shared_shingles = probes.groupBy("shingle").count().filter("count > 1")
    return (
        lookup_join(probes, shared_shingles, "shingle")
        .groupBy("node", "size", "copies")
        .agg(
            F.max(struct("count", "shingle")).getField("shingle").alias("home"),
            collect_list("shingle").alias("probes"),
        )
        .withColumn("is_connected", lit(False))
    )


def assign_component_buckets(
    nodes: DataFrame, roots: DataFrame, nodes_per_block: int
) -> DataFrame:
    """Move each component in ``roots`` larger than a block to its own bucket, marked connected."""
    large_components = (
        roots.groupBy("root").count().filter(col("count") >= nodes_per_block)
    )
    members = lookup_join(roots, large_components, "root", "left_semi").union(
        large_components.select("root", "root")
    )
    is_member = isnotnull("root")
    bucket = when(is_member, xxhash64("root")).otherwise(col("home"))
    nodes_with_roots = nodes.join(members, "node", "left")
    return nodes_with_roots.withColumns(
        {"home": bucket, "is_connected": is_member}
    ).drop("root")


def assign_blocks(nodes: DataFrame, nodes_per_block: int) -> DataFrame:
    """Hash-partition each bucket's staged nodes into ``strips`` blocks."""
    load = F.sum(greatest(lit(1 / nodes_per_block), col("size") / _SHINGLES_PER_BLOCK))
    buckets = nodes.groupBy("home").agg(least(ceil(load), count("*")).alias("strips"))
    return lookup_join(nodes, buckets, "home").withColumn(
        "strip", pmod(xxhash64("node"), "strips")
    )


def candidate_bucket_pairs(nodes: DataFrame) -> DataFrame:
    """Return the bucket pairs that may contain a match, except self-pairs of connected buckets."""
    buckets = nodes.select(
        explode("probes").alias("shingle"), "home", "strips"
    ).distinct()
    pair_columns = ["home_a", "strips_a", "home_b", "strips_b"]
    cross_pairs = tiled_self_join(
        stage_to_parquet(buckets), ["shingle"], "home"
    ).select(*pair_columns)
    self_pairs = nodes.filter("NOT is_connected").select(
        "home", "strips", "home", "strips"
    )
    return cross_pairs.union(self_pairs).distinct()


def has_skewed_bucket(nodes: DataFrame) -> bool:
    """Return whether any bucket is large enough to need `probe_tiles`."""
    return not nodes.filter(col("strips") > _STRIP_COUNT_THRESHOLD).isEmpty()


def all_tiles(pairs: DataFrame) -> DataFrame:
    """Return every block pair of the given bucket pairs exactly once."""
    first_strip = when(col("home_a") == col("home_b"), col("strip_a")).otherwise(0)
    return _build_tiles(pairs, sequence(first_strip, col("strips_b") - 1))


def probe_tiles(pairs: DataFrame) -> DataFrame:
    """Pair each skewed bucket's first block with all its own blocks and those of smaller buckets."""
    skewed_pairs = canonicalise_pairs(pairs, "strips").filter(
        col("strips_b") > _STRIP_COUNT_THRESHOLD
    )
    return _build_tiles(skewed_pairs, array(lit(0).cast("long")))


def _build_tiles(pairs: DataFrame, strip_ids_b: Column) -> DataFrame:
    exploded = pairs.withColumn(
        "strip_a", explode(sequence(lit(0), col("strips_a") - 1))
    )
    return (
        repartition_for_fanout(exploded, "home_a", "home_b", "strip_a")
        .withColumn("strip_b", explode(strip_ids_b))
        .selectExpr(
            "named_struct('home', home_a, 'strip', strip_a) AS block_a",
            "named_struct('home', home_b, 'strip', strip_b) AS block_b",
        )
    )
