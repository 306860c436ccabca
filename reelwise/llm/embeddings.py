"""Near-duplicate vector search on a sharded proximity graph (Subramanya et al., NeurIPS 2019).

1. Assign each distinct vector to its few nearest cells. Split oversized cells into shards.
2. Build a robust-pruned graph per shard, then merge each vector's adjacency lists.
3. For each vector, search the shards of its cells on the merged graph, starting at their medoids.
4. Verify the candidates in double precision, and audit recall against brute force.

A dense cluster of near-duplicates (the ``crowd`` column) that would overflow a cell gets dedicated
shards. Its members are guaranteed to be linked, so only the other vectors in the same cells search
those shards.
"""

import math
import warnings
from collections.abc import Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    exists,
    explode,
    expr,
    first,
    flatten,
    forall,
    greatest,
    least,
    lit,
    monotonically_increasing_id,
    pmod,
    struct,
    when,
    xxhash64,
)

from reelwise.llm.arrays import (
    as_lists,
    to_struct_array,
    batched_udf,
    from_lists,
    offsets_to_row_indices,
    split_into_chunks,
    concat_ranges,
)
from reelwise.llm.links import (
    LINK_SUMMARY_SCHEMA,
    link_counts,
    summarise_links,
    with_components,
)
from reelwise.llm.staging import stage_to_parquet, workbench
from reelwise.llm.vector_cells import fit_codebooks, nearest_cells
from reelwise.llm.vector_crowds import (
    NO_CLUSTER,
    assign_clusters,
    find_centres,
    links_within_clusters,
)
from reelwise.llm.vector_graph import (
    build_graph,
    dot_products,
    find_medoid,
    range_search,
)
from reelwise.operators.joins import lookup_join, repartition_for_fanout

# The search also traverses vectors whose similarity is up to this far below the threshold.
_DETOUR = 0.05

_CELL_KEYS = ["dimensions", "cell"]


class GraphIndexConfig(NamedTuple):
    """Build and search parameters for the index, and the sizes of its two samples.

    Cells hold ``cell_vectors`` vectors on average, and a shard at most about twice that. Each
    vector is assigned to ``overlap`` cells. Cell and cluster centres are fitted on
    ``sample_vectors`` vectors. Recall is measured by comparing ``audit_vectors`` unclustered
    vectors, and as many clustered ones, against all vectors.
    """

    cell_vectors: int = 1_024
    overlap: int = 4
    degree: int = 12
    beam: int = 8
    sample_vectors: int = 16_384
    audit_vectors: int = 2_048
    min_recall: float = 0.95
    attempts: int = 3


def link_similar_vectors(
    embeddings: DataFrame,
    threshold: float = 0.9,
    index: GraphIndexConfig = GraphIndexConfig(),
) -> DataFrame:
    """Link (``vec_id``, ``embedding``) rows whose cosine similarity is at least ``threshold``.

    The threshold is inclusive, and there are no false positives. While the audited recall is below
    ``index.min_recall``, the index is rebuilt with twice the overlap and beam width; a warning is
    issued if the last attempt still falls short. Returns one row per input row, with:

    - ``vec_id`` and ``n_links``, the number of other rows linked directly (never overcounted);
    - ``component_id``, the smallest id in the row's connected component, using links from any cell;
    - ``kept``, whether ``component_id`` is the row's own id;
    - ``audited_recall``, the recall of links that require a search, identical in all rows.

    Vectors that are null, empty or zero, or contain a null or non-finite value, have no links.
    Vectors of different lengths never link. Duplicate rows and equal vectors are linked copies.
    Rows with a null or duplicate id are compared by their own vector; ``component_id`` is null only
    if the component has no id. Other columns are ignored, and empty input gives an empty result.
    """
    if not 0 < threshold <= 1:
        raise ValueError("The threshold must be above 0 and at most 1.")
    with workbench(embeddings.sparkSession) as materialise:
        hashed_df = _with_digests(embeddings)
        nodes = stage_to_parquet(
            hashed_df.filter("digest IS NOT NULL")
            .groupBy("digest")
            .agg(
                F.min("vec_id").alias("first_id"),
                count("*").alias("copies"),
                first("vector").alias("vector"),
            )
            .withColumn("node", monotonically_increasing_id())
        )
        summaries, recall = _find_links_with_recall(nodes, threshold, index)
        components = with_components(nodes.drop("vector"), summaries, "first_id")
        component_id = coalesce("least_first_id", "vec_id")
        result = lookup_join(
            hashed_df.drop("vector"), components, "digest", "left"
        ).select(
            "vec_id",
            coalesce("n_links", lit(0)).alias("n_links"),
            component_id.alias("component_id"),
            col("vec_id").eqNullSafe(component_id).alias("kept"),
            lit(recall).alias("audited_recall"),
        )
        return materialise(result)


def _with_digests(embeddings: DataFrame) -> DataFrame:
    """Return rows with a 128-bit ``digest`` of their ``vector``, null for invalid vectors."""
    is_float32 = (
        embeddings.schema["embedding"].dataType.simpleString() == "array<float>"
    )
    vector = col("embedding").cast("array<float>" if is_float32 else "array<double>")
    is_valid = forall(vector, lambda x: F.abs(x) < math.inf) & exists(
        vector, lambda x: x != 0
    )
    digest = struct(
        *(xxhash64(lit(half), vector).alias(half) for half in ("high", "low"))
    )
    return embeddings.select(
        col("vec_id").cast("long"),
        vector.alias("vector"),
        when(is_valid, digest).alias("digest"),
    )


def _find_links_with_recall(
    nodes: DataFrame, threshold: float, index: GraphIndexConfig
) -> tuple[DataFrame, float]:
    n_nodes = nodes.count()
    if not n_nodes:
        return nodes.sparkSession.createDataFrame([], LINK_SUMMARY_SCHEMA), 1.0
    sample = (
        nodes.orderBy("digest.high")
        .limit(index.sample_vectors)
        .select("vector")
        .toArrow()
    )
    sample = _normalise_vectors(_to_matrix(sample["vector"].combine_chunks()))
    samples_per_cell = index.cell_vectors * len(sample) / n_nodes
    centres = find_centres(sample, threshold, samples_per_cell)
    # Replace each cluster with its centre, or it would attract many cells and be split across them.
    unclustered = sample[assign_clusters(sample, centres, threshold) == NO_CLUSTER]
    sample = np.vstack((unclustered, centres), dtype=sample.dtype)
    for _ in range(index.attempts):
        codebooks = fit_codebooks(
            sample, math.ceil(len(sample) * index.overlap / samples_per_cell)
        )
        assigned_df = stage_to_parquet(
            _assign_cells(nodes, codebooks, centres, threshold, index.overlap)
        )
        members = _assign_shards(assigned_df, index)
        summaries = _search_shards(
            members, _build_merged_graph(members, index), threshold, index
        )
        recall = _estimate_recall(
            assigned_df, summaries, threshold, index.audit_vectors
        )
        if recall >= index.min_recall:
            break
        index = index._replace(overlap=2 * index.overlap, beam=2 * index.beam)
    else:
        warnings.warn(f"The vector graph found only {recall:.1%} of the audited links.")
    return stage_to_parquet(summaries.union(links_within_clusters(assigned_df))), recall


def _assign_cells(
    nodes: DataFrame,
    codebooks: list[np.ndarray],
    centres: np.ndarray,
    threshold: float,
    overlap: int,
) -> DataFrame:
    """Add each node's ``dimensions``, nearest ``cells`` and cluster id (``crowd``)."""

    def assign_batch(vectors: pa.ListArray) -> pa.Array:
        unit_vectors = _pad_or_truncate(
            _normalise_vectors(_to_matrix(vectors), np.float64), centres.shape[1]
        )
        cells = nearest_cells(unit_vectors.astype(np.float32), codebooks, overlap)
        return to_struct_array(
            cells=as_lists(cells.ravel(), np.arange(len(cells) + 1) * cells.shape[1]),
            crowd=assign_clusters(unit_vectors, centres, threshold),
        )

    assignment = batched_udf(assign_batch, "cells array<long>, crowd long", 512)(
        "vector"
    )
    assigned_df = nodes.withColumn("place", assignment)
    return assigned_df.selectExpr(
        *nodes.columns, "size(vector) AS dimensions", "place.*"
    )


def _assign_shards(assigned_df: DataFrame, index: GraphIndexConfig) -> DataFrame:
    """Return one row per vector and cell, with its ``shard`` out of the cell's ``shards``.

    Within a cell, each cluster and the unclustered remainder get a range of ``own_shards`` shards
    starting at ``first_shard``.
    """
    members = assigned_df.withColumn("cell", explode("cells"))
    shard_count = ceil(count("*") / (2 * index.cell_vectors)).alias("own_shards")
    cell_window = Window.partitionBy(*_CELL_KEYS)
    shard_sum = F.sum("own_shards")
    layout = (
        members.groupBy(*_CELL_KEYS, "crowd")
        .agg(shard_count)
        .withColumn(
            "first_shard",
            shard_sum.over(cell_window.orderBy("crowd")) - col("own_shards"),
        )
        .withColumn("shards", shard_sum.over(cell_window))
    )
    return (
        lookup_join(
            members,
            stage_to_parquet(layout.filter("shards > 1")),
            [*_CELL_KEYS, "crowd"],
            "left",
        )
        .fillna({"first_shard": 0, "own_shards": 1, "shards": 1})
        .withColumn("shard", col("first_shard") + pmod("digest.low", "own_shards"))
    )


def _build_merged_graph(members: DataFrame, index: GraphIndexConfig) -> DataFrame:
    """Build a graph per shard and merge the ``neighbours`` of each ``node`` across its shards."""

    def build_shard_graph(shard: pa.Table) -> pa.Table:
        shard = _sort_by_digest(shard)
        nodes = shard["node"].to_numpy()
        adjacency = build_graph(
            _normalise_vectors(_to_matrix(shard["vector"])), index.degree
        )
        return pa.table({"node": nodes, "neighbours": list(nodes[adjacency])})

    shard_rows = members.select(*_CELL_KEYS, "shard", "node", "digest.high", "vector")
    return (
        repartition_for_fanout(shard_rows, *_CELL_KEYS, "shard")
        .groupBy(*_CELL_KEYS, "shard")
        .applyInArrow(build_shard_graph, "node long, neighbours array<long>")
        .groupBy("node")
        .agg(array_distinct(flatten(collect_list("neighbours"))).alias("neighbours"))
    )


def _search_shards(
    members: DataFrame, graph: DataFrame, threshold: float, index: GraphIndexConfig
) -> DataFrame:
    """Search each vector's shard and the later shards of its cell, skipping its own cluster."""
    tile_keys = [*_CELL_KEYS, "asking", "searched"]
    skipped_shards = when(col("crowd") != NO_CLUSTER, col("own_shards")).otherwise(0)
    tile_rows = (
        members.withColumn("skipped", skipped_shards)
        .filter("shards > skipped")
        .join(graph, "node")
        .withColumn("other", expr("explode(sequence(0L, shards - skipped - 1))"))
        .withColumn("other", expr("if(other < first_shard, other, other + skipped)"))
        .withColumn("asking", least("shard", "other"))
        .withColumn("searched", greatest("shard", "other"))
        .select(
            *tile_keys,
            "shard",
            "node",
            "digest.high",
            "copies",
            "vector",
            "cells",
            "neighbours",
        )
    )

    def search_tile(key: tuple, tile: pa.Table) -> pa.Table:
        _, cell, query_shard, target_shard = (scalar.as_py() for scalar in key)
        tile = _sort_by_digest(tile)
        shard_ids = tile["shard"].to_numpy()
        side_indices = np.flatnonzero(shard_ids == query_shard), np.flatnonzero(
            shard_ids == target_shard
        )
        a, b = _find_verified_links(tile, *side_indices, threshold, index.beam)
        in_first_cell = ~_share_an_earlier_cell(tile["cells"], cell, a, b)
        nodes = tile["node"].to_numpy()
        copies = tile["copies"].to_numpy()
        summaries = []
        for is_first, mask in ((True, in_first_cell), (False, ~in_first_cell)):
            summary = pa.Table.from_struct_array(
                summarise_links(nodes, copies, a[mask], b[mask])
            )
            summary = summary.append_column("cell", pa.repeat(cell, len(summary)))
            summaries.append(
                summary.append_column("is_first", pa.repeat(is_first, len(summary)))
            )
        return pa.concat_tables(summaries)

    tiles = repartition_for_fanout(tile_rows, *tile_keys).groupBy(*tile_keys)
    tile_summaries = tiles.applyInArrow(
        search_tile, f"{LINK_SUMMARY_SCHEMA}, cell long, is_first boolean"
    )
    return _deduplicate_link_counts(stage_to_parquet(tile_summaries))


def _deduplicate_link_counts(summaries: DataFrame) -> DataFrame:
    """Count each link only in its first shared cell (``is_first``), keeping all for connectivity.

    The search may miss a link in that cell. Links within a single cell are also distinct, so a
    node's count is raised to at least its largest per-cell count. This ensures that a connected
    node never has a count of zero.
    """
    summaries = summaries.withColumn("counted", expr("if(is_first, links, 0)"))
    corrections = (
        summaries.groupBy("node", "cell")
        .agg(F.sum("links").alias("links"), F.sum("counted").alias("counted"))
        .groupBy("node")
        .agg((F.max("links") - F.sum("counted")).alias("links"))
        .filter("links > 0")
        .selectExpr("node", "node AS root", "links")
    )
    return summaries.selectExpr("node", "root", "counted AS links").union(corrections)


def _find_verified_links(
    batch: pa.RecordBatch,
    query_rows: np.ndarray,
    target_rows: np.ndarray,
    threshold: float,
    beam_width: int,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct links from ``query_rows`` to ``target_rows`` as row indices."""
    if not len(query_rows) or not len(target_rows):
        return query_rows[:0], target_rows[:0]
    vectors = _to_matrix(batch["vector"])
    unit_vectors = _normalise_vectors(vectors)
    is_same_shard = query_rows[0] == target_rows[0]
    entry_points = np.full((len(query_rows), 1), find_medoid(unit_vectors[target_rows]))
    if is_same_shard:
        # A query that is a node of the graph also uses itself as an entry point.
        entry_points = np.column_stack((entry_points, np.arange(len(query_rows))))
    adjacency = _local_adjacency(batch.take(target_rows))
    radius = threshold - _DETOUR
    candidates = range_search(
        unit_vectors[query_rows],
        unit_vectors[target_rows],
        adjacency,
        entry_points,
        radius,
        beam_width,
    )
    query_idx, target_idx = np.nonzero(
        np.triu(candidates | candidates.T, 1) if is_same_shard else candidates
    )
    a = query_rows[query_idx]
    b = target_rows[target_idx]
    norms = np.linalg.norm(vectors, axis=1)
    is_link = dot_products(vectors, vectors, a, b) / (norms[a] * norms[b]) >= threshold
    return a[is_link], b[is_link]


def _local_adjacency(shard: pa.RecordBatch) -> np.ndarray:
    """Return the merged graph's adjacency lists restricted to the shard, as row indices."""
    nodes = shard["node"].to_numpy()
    neighbours, offsets = from_lists(shard["neighbours"])
    order = np.argsort(nodes)
    target = order.take(
        np.searchsorted(nodes[order], neighbours.to_numpy()), mode="clip"
    )
    source = offsets_to_row_indices(offsets)
    is_local = (nodes[target] == neighbours.to_numpy()) & (source != target)
    source = source[is_local]
    target = target[is_local]
    degrees = np.bincount(source, minlength=len(nodes))
    adjacency = np.tile(np.arange(len(nodes))[:, None], degrees.max() or 1)
    adjacency[source, concat_ranges(0, degrees)] = target
    return adjacency


def _share_an_earlier_cell(
    cells: pa.ListArray, cell: int, a: np.ndarray, b: np.ndarray
):
    """Flag links whose endpoints share a cell before ``cell``, to avoid double counting."""
    columns = cells.flatten().to_numpy().reshape(len(cells), -1).T
    shares_cell = np.zeros(len(a), bool)
    for cells_a in columns:
        earlier_cells = np.where(cells_a < cell, cells_a, -1)[a]
        for cells_b in columns:
            shares_cell |= earlier_cells == cells_b[b]
    return shares_cell


def _estimate_recall(
    assigned_df: DataFrame, summaries: DataFrame, threshold: float, sample_size: int
) -> float:
    """Estimate recall on a sample, as the lower of overall recall and mean per-vector recall.

    Intra-cluster links do not depend on the search and are excluded. Clustered and unclustered
    vectors are sampled and scored separately, so clusters cannot dominate the estimate, and the
    lower recall is returned.
    """
    unclustered_df, clustered_df = (
        assigned_df.filter(condition)
        .orderBy("digest.low")
        .limit(sample_size)
        .select("node", "crowd", "vector")
        for condition in (col("crowd") == NO_CLUSTER, col("crowd") != NO_CLUSTER)
    )
    probes = unclustered_df.union(clustered_df).toArrow()
    count_probe_links = partial(
        _count_true_links, probes.combine_chunks().to_batches()[0], threshold
    )
    partial_counts = assigned_df.select("node", "crowd", "copies", "vector").mapInArrow(
        count_probe_links, "node long, in_crowd boolean, truth long"
    )
    true_counts = partial_counts.groupBy("node", "in_crowd").agg(
        F.sum("truth").alias("truth")
    )
    joined_df = true_counts.join(link_counts(summaries), "node", "left").fillna(
        0, "links"
    )
    recall = expr("least(sum(links) / sum(truth), avg(links / truth), 1.0D)").alias(
        "recall"
    )
    recall_rows = joined_df.groupBy("in_crowd").agg(recall).collect()
    return min((row.recall for row in recall_rows), default=1.0)


def _count_true_links(
    probes: pa.RecordBatch, threshold: float, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    def unpack_batch(rows: pa.RecordBatch) -> tuple[np.ndarray, ...]:
        unit_vectors = _normalise_vectors(_to_matrix(rows["vector"]), np.float64)
        lengths = rows["vector"].value_lengths().to_numpy()
        return rows["node"].to_numpy(), rows["crowd"].to_numpy(), lengths, unit_vectors

    probe_nodes, probe_clusters, probe_lengths, probe_vectors = unpack_batch(probes)
    in_cluster = probe_clusters != NO_CLUSTER
    true_counts = np.zeros(len(probes), np.int64)
    for batch in batches:
        for chunk in split_into_chunks(batch, 1_024):
            nodes, clusters, lengths, unit_vectors = unpack_batch(chunk)
            a, b = np.nonzero(
                probe_vectors @ _pad_or_truncate(unit_vectors, probe_vectors.shape[1]).T
                >= threshold
            )
            is_link = (probe_nodes[a] != nodes[b]) & (probe_lengths[a] == lengths[b])
            is_link &= ~in_cluster[a] | (probe_clusters[a] != clusters[b])
            np.add.at(true_counts, a[is_link], chunk["copies"].to_numpy()[b[is_link]])
    counts = pa.record_batch(
        {"node": probe_nodes, "in_crowd": in_cluster, "truth": true_counts}
    )
    yield counts.filter(true_counts > 0)


def _sort_by_digest(group: pa.Table) -> pa.RecordBatch:
    """Sort a group by digest so that results do not depend on input row order."""
    return group.sort_by("high").combine_chunks().to_batches()[0]


def _to_matrix(vectors: pa.ListArray) -> np.ndarray:
    """Return a zero-padded float64 matrix, with rows scaled by powers of two to avoid overflow."""
    values, offsets = from_lists(vectors)
    lengths = np.diff(offsets)
    matrix = np.zeros((len(vectors), lengths.max()))
    matrix[np.arange(lengths.max()) < lengths[:, None]] = values.to_numpy()
    return np.ldexp(matrix, -np.frexp(np.abs(matrix).max(axis=1, keepdims=True))[1])


def _normalise_vectors(matrix: np.ndarray, dtype: type = np.float32) -> np.ndarray:
    return (matrix / np.linalg.norm(matrix, axis=1, keepdims=True)).astype(dtype)


def _pad_or_truncate(matrix: np.ndarray, width: int) -> np.ndarray:
    return np.pad(matrix[:, :width], ((0, 0), (0, max(width - matrix.shape[1], 0))))
