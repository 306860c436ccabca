"""Compute link counts and connected components from per-task link summaries.

A node represents all rows with identical content. A group of n near-duplicates has n^2 links, so
links are aggregated within the task that finds them. Each task emits one row per node, with the
number of rows linked to the node in that task and the ``root`` of its local component.
"""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit

from reelwise.llm.arrays import to_struct_array
from reelwise.operators.graph import component_roots
from reelwise.operators.joins import lookup_join

LINK_SUMMARY_SCHEMA = "node long, root long, links long"

_EDGES_PER_TASK = 1_000_000


def summarise_links(
    nodes: np.ndarray, copy_counts: np.ndarray, src: np.ndarray, dst: np.ndarray
) -> pa.StructArray:
    """Aggregate distinct links into `LINK_SUMMARY_SCHEMA` rows, one per linked node.

    ``src`` and ``dst`` hold the link endpoints as indices into ``nodes``.
    """
    n_links = np.zeros(len(nodes), np.int64)
    np.add.at(n_links, src, copy_counts[dst])
    np.add.at(n_links, dst, copy_counts[src])
    roots = nodes[_label_components(len(nodes), src, dst)]
    has_links = n_links > 0
    return to_struct_array(
        node=nodes[has_links], root=roots[has_links], links=n_links[has_links]
    )


def link_counts(summaries: DataFrame) -> DataFrame:
    """Return the total ``links`` for each ``node`` with at least one link."""
    return summaries.groupBy("node").agg(F.sum("links").alias("links"))


def find_roots(summaries: DataFrame) -> DataFrame:
    """Map each non-root ``node`` to its ``root``, the minimum node of its connected component."""
    edges = summaries.filter("node <> root").select("root", "node")
    num_partitions = max(math.ceil(summaries.count() / _EDGES_PER_TASK), 1)
    star_edges = edges.repartition(num_partitions, "node").mapInArrow(
        _contract_edges, "root long, node long"
    )
    return component_roots(star_edges)


def with_components(
    nodes: DataFrame, summaries: DataFrame, *label_cols: str
) -> DataFrame:
    """Add ``n_links`` and each label column's per-component minimum, ``least_<label>``.

    ``nodes`` must contain ``node``, ``copies`` and ``label_cols``, and ``summaries`` should already
    be staged. A node's exact duplicates count as links.
    """
    members = nodes.join(find_roots(summaries), "node", "left").withColumn(
        "root", coalesce("root", "node")
    )
    min_labels = members.groupBy("root").agg(
        *(F.min(name).alias(f"least_{name}") for name in label_cols)
    )
    with_counts = members.join(link_counts(summaries), "node", "left").withColumn(
        "n_links", coalesce("links", lit(0)) + col("copies") - 1
    )
    return lookup_join(with_counts, min_labels, "root").drop("root", "links")


def _contract_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Contract bounded chunks of edges into star graphs to reduce distributed iterations."""
    buffer, n_edges = [], 0
    for batch in batches:
        buffer.append(np.stack([column.to_numpy() for column in batch.columns]))
        n_edges += len(batch)
        if n_edges > _EDGES_PER_TASK:
            yield _to_star_edges(np.hstack(buffer))
            buffer, n_edges = [], 0
    if n_edges:
        yield _to_star_edges(np.hstack(buffer))


def _to_star_edges(edges: np.ndarray) -> pa.RecordBatch:
    nodes, endpoints = np.unique(edges, return_inverse=True)
    roots = nodes[_label_components(len(nodes), *endpoints.reshape(2, -1))]
    return pa.record_batch(
        {"root": roots[roots != nodes], "node": nodes[roots != nodes]}
    )


def _label_components(size: int, src: np.ndarray, dst: np.ndarray) -> np.ndarray:
    """Label each node with its component's minimum index, using hooking and pointer jumping."""
    parent = np.arange(size)
    while len(src):
        np.minimum.at(parent, np.maximum(src, dst), np.minimum(src, dst))
        while not np.array_equal(grandparent := parent[parent], parent):
            parent = grandparent
        src, dst = parent[src], parent[dst]
        src, dst = src[src != dst], dst[src != dst]
    return parent
