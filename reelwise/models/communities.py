"""Community detection on the co-rating graph using modularity-based label propagation.

Labels propagate from movies to users and back (Liu and Murata's LPAb+, 2010). This uses the full
movie graph without building it, so a pass is linear in the ratings, not in the co-rated pairs.
Ratings stay in their blocks and votes are counted locally, so a pass shuffles only labels.
"""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, desc, lit

from reelwise.functions.packing import opens_run, runs_of
from reelwise.operators import catalogue, matrix
from reelwise.operators.joins import ROWS_PER_TASK, lookup_join, partition_count
from reelwise.operators.link_blocks import PARCELS, Block, Side, link_blocks
from reelwise.operators.ranking import top_k
from reelwise.sources.workspace import materialize

# Votes for a receiver above this degree are pre-aggregated before they reach its task.
_HOT_DEGREE = 200_000


class _VoteCounts(NamedTuple):
    """Vote ``counts``, sorted by ``owners`` and then by label.

    Each row of ``states`` is a label followed by its volumes. Zeros mark an id without a vote.
    """

    owners: np.ndarray
    states: np.ndarray
    counts: np.ndarray


def detect_movie_communities(
    ratings: DataFrame, passes: tuple[int, ...] = (3, 2)
) -> DataFrame:
    """Assign each rated movie a ``community_id`` (the lowest member id) and ``community_size``.

    Each entry in ``passes`` runs that many label propagation passes, followed by a community
    merge. A movie that shares no rater with another forms a singleton community.
    """
    cells = materialize(matrix.rated_cells(ratings))
    with link_blocks(cells.dropna(), *matrix.CELL_KEYS, lit(1), _HOT_DEGREE) as (
        by_user,
        by_movie,
    ):
        movies = _initialise_labels(by_user, by_movie)
        total = movies.agg(F.sum("degree")).first()[0] or 0
        for num_passes in passes:
            for _ in range(num_passes):
                users = _propagate_labels(by_movie, movies, by_user, total).filter(
                    "degree > 1"
                )
                users = materialize(users)
                movies = materialize(_propagate_labels(by_user, users, by_movie, total))
            merges = _find_community_merges(by_user, users, by_movie, movies, total)
            merged = lookup_join(movies, merges, "label", "left")
            merged = merged.withColumn("label", coalesce("host", "label"))
            movies = materialize(merged.drop("host"))

    movies = movies.withColumnRenamed("id", "movie_id")
    communities = movies.groupBy("label").agg(
        F.min("movie_id").alias("lowest"), count("*").alias("size")
    )
    members = lookup_join(movies, communities, "label")
    return (
        cells.select("movie_id")
        .distinct()
        .join(members, "movie_id", "left")
        .select(
            "movie_id",
            coalesce("lowest", "movie_id").alias("community_id"),
            coalesce("size", lit(1)).alias("community_size"),
        )
    )


def top_community_genres(
    members: DataFrame, movies: DataFrame, k: int = 3
) -> DataFrame:
    """Return each community's ``k`` most frequent genres and the ``share`` of its movies in each."""
    counts = (
        members.join(catalogue.movie_genres(movies), "movie_id")
        .groupBy("community_id", "community_size", "genre")
        .agg(count("*").alias("movie_count"))
    )
    share = col("movie_count") / col("community_size")
    return top_k(counts, ["community_id"], [desc("movie_count"), "genre"], k).select(
        "community_id",
        "community_size",
        "rank",
        "genre",
        "movie_count",
        share.alias("share"),
    )


def _label_volumes(nodes: DataFrame) -> DataFrame:
    return nodes.groupBy("label").agg(F.sum("degree").alias("volume"))


def _initialise_labels(by_user: Side, by_movie: Side) -> DataFrame:
    """Label each movie with its id. ``degree`` counts its raters who also rated another movie."""

    def send_initial_votes(block: Block) -> pa.Table:
        # A user split across blocks has many edges, but none of them are in block.own.
        has_multiple_edges = (
            np.bincount(block.own.owners, minlength=len(block.ids)) != 1
        )
        return _send_votes(block, np.outer(has_multiple_edges, [0, 1]))

    movies = _select_best_labels(
        by_movie, by_user.each(send_initial_votes, PARCELS), total=1
    )
    return materialize(movies.withColumn("label", col("id")))


def _propagate_labels(
    senders: Side, nodes: DataFrame, receivers: Side, total: int
) -> DataFrame:
    """Assign each receiver the label with the best modularity gain (actual minus expected edges)."""
    return _select_best_labels(
        receivers, _build_vote_messages(senders, nodes, _label_volumes(nodes)), total
    )


def _build_vote_messages(
    senders: Side, nodes: DataFrame, volumes: DataFrame
) -> DataFrame:
    """Build messages containing each node's label and that label's ``volumes``."""
    state_cols = volumes.columns
    node_states = senders.homed(lookup_join(nodes.drop("degree"), volumes, "label"))
    return senders.meet(
        node_states,
        lambda block, local_nodes: _send_votes(
            block, _build_state_matrix(block, local_nodes, state_cols)
        ),
        PARCELS,
    )


def _select_best_labels(
    receivers: Side, vote_messages: DataFrame, total: int
) -> DataFrame:
    """Select the best ``label`` for each ``id`` with votes, and its vote count as ``degree``."""

    def select_block_labels(block: Block, messages: pa.Table) -> pa.Table:
        owners, states, counts = _count_block_votes(block, messages)
        starts, lengths = runs_of(owners)
        degrees = np.add.reduceat(counts, starts)
        gains = counts - degrees.repeat(lengths) * states[:, 1].astype(float) / total
        best = np.flatnonzero(
            gains == np.maximum.reduceat(gains, starts).repeat(lengths)
        )
        labels = states[best[opens_run(owners[best])], 0]
        return pa.table(
            {"id": block.ids[owners[starts]], "degree": degrees, "label": labels}
        )

    return receivers.meet(
        vote_messages, select_block_labels, "id long, degree long, label long"
    )


def _find_community_merges(
    by_user: Side, users: DataFrame, by_movie: Side, movies: DataFrame, total: int
) -> DataFrame:
    """Map each ``label`` that gains by merging to a larger ``host`` that keeps its own label."""
    volumes = materialize(
        _label_volumes(users)
        .toDF("label", "users")
        .join(_label_volumes(movies).toDF("label", "movies"), "label")
    )
    state_cols = volumes.columns

    def count_cross_edges(block: Block, received: pa.Table) -> pa.Table:
        user_states = _build_state_matrix(
            block, received.filter(received["parcel"].is_null()), state_cols
        )
        return _inter_community_links(
            user_states,
            _count_block_votes(block, received.filter(received["parcel"].is_valid())),
            total,
        )

    labelled_users = by_user.homed(lookup_join(users.drop("degree"), volumes, "label"))
    endpoints = _build_vote_messages(by_movie, movies, volumes).unionByName(
        labelled_users, allowMissingColumns=True
    )
    cross_edges = by_user.meet(
        endpoints,
        count_cross_edges,
        "label long, host long, count long, by_chance double",
    )
    candidates = (
        cross_edges.repartition(
            partition_count(cross_edges, total, ROWS_PER_TASK), "label"
        )
        .groupBy("label", "host")
        .agg((F.sum("count") - F.max("by_chance")).alias("gain"))
    )
    best = top_k(candidates.filter("gain > 0"), ["label"], [desc("gain"), "host"], 1)
    proposals = materialize(best.select("label", "host"))
    return lookup_join(
        proposals, proposals.select(col("label").alias("host")), "host", "left_anti"
    )


def _inter_community_links(
    user_states: np.ndarray, votes: _VoteCounts, total: int
) -> pa.Table:
    """Count a block's edges between community pairs. ``host`` has the larger movie volume."""
    labelled_users = np.flatnonzero(user_states[:, 1] > 0)
    _, first_idx, codes = np.unique(
        user_states[labelled_users, 0], return_index=True, return_inverse=True
    )
    # Use one representative for all of the block's users with the same label.
    representatives = np.full(len(user_states), -1)
    representatives[labelled_users] = labelled_users[first_idx[codes]]
    owners = representatives[votes.owners]
    cross_idx = np.flatnonzero(
        (owners >= 0) & (user_states[owners, 0] != votes.states[:, 0])
    )
    owners, states, counts = _aggregate_votes(
        owners[cross_idx], cross_idx, votes.counts[cross_idx], votes.states
    )
    (a, a_users, a_movies), (b, b_users, b_movies) = user_states[owners].T, states.T
    expected_edges = (
        a_users.astype(float) * b_movies + b_users.astype(float) * a_movies
    ) / total
    a_is_host = (a_movies > b_movies) | (a_movies == b_movies) & (a < b)
    label = np.where(a_is_host, b, a)
    host = np.where(a_is_host, a, b)
    return pa.table(
        {"label": label, "host": host, "count": counts, "by_chance": expected_edges}
    )


def _build_state_matrix(
    block: Block, nodes: pa.Table, state_cols: list[str]
) -> np.ndarray:
    """Build one row of ``state_cols`` per id in the block, with zeros for ids not in ``nodes``."""
    states = np.zeros((len(block.ids), len(state_cols)), np.int64)
    row_idx = np.searchsorted(block.ids, nodes["id"].to_numpy())
    states[row_idx] = np.column_stack([nodes[name].to_numpy() for name in state_cols])
    return states


def _send_votes(block: Block, states: np.ndarray) -> pa.Table:
    """Emit a block's votes, pre-aggregating those for receivers that are split across blocks."""
    partial_votes = _aggregate_votes(
        block.lent.owners, block.lent.sources, block.lent.values, states
    )
    return block.post(
        states,
        partial_votes.owners,
        np.column_stack([partial_votes.states, partial_votes.counts]),
    )


def _count_block_votes(block: Block, messages: pa.Table) -> _VoteCounts:
    """Count all votes for a block's ids, including the pre-aggregated ones."""
    states, partial_owners, partials = block.receive(messages)
    partial_edges = (
        partial_owners,
        len(states) + np.arange(len(partials)),
        partials[:, -1],
    )
    owners, sources, counts = map(np.concatenate, zip(block.own, partial_edges))
    return _aggregate_votes(
        owners, sources, counts, np.concatenate([states, partials[:, :-1]])
    )


def _aggregate_votes(
    owners: np.ndarray, sources: np.ndarray, counts: np.ndarray, states: np.ndarray
) -> _VoteCounts:
    """Sum ``counts`` by owner and source label, where ``sources`` index the rows of ``states``."""
    labels, codes = np.unique(states[:, 0], return_inverse=True)
    keys = owners.astype(np.int64) * len(labels) + codes[sources]
    vote_idx = np.flatnonzero((states[:, 1] > 0)[sources])
    vote_idx = vote_idx[np.argsort(keys[vote_idx])]
    starts, _ = runs_of(keys[vote_idx])
    first_idx = vote_idx[starts]
    sums = np.add.reduceat(counts[vote_idx], starts, dtype=np.int64)
    return _VoteCounts(owners[first_idx], states.take(sources[first_idx], axis=0), sums)
