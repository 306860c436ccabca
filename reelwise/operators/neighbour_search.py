"""Exact top-k nearest neighbour search over movies, with one block of movies per task.

Each user history is shuffled once to every block that contains one of its movies, in a compressed
payload with the other histories for that block. The block's task generates all co-ratings of its
movies in small batches, and emits rows only for the top-k candidate pairs.

A hot movie would pull too many histories into one task, so it is not assigned to a block. Since
similarity is symmetric, each block instead emits its own best candidates for that movie. Pairs of
two hot movies are summed with a Spark aggregation.
"""

from collections.abc import Iterable, Iterator
from functools import reduce
from math import ceil
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_list, when

from reelwise.functions.packing import block_of, opens_run, pack, runs_of, spans, unpack
from reelwise.operators import partners, similarity
from reelwise.operators.joins import block_count
from reelwise.operators.matrix import CELL_KEYS
from reelwise.operators.partner_sums import PAIR_SUMS, best_pairs, mapped, pair_columns
from reelwise.sources.workspace import materialize

# A task holds at most one cell per co-rating of its block, and all co-ratings of one movie.
_MATCHES_PER_BLOCK = 36_000_000
_HOT_KEY_MATCH_THRESHOLD = 2_000_000

# Sized so that a batch of co-ratings fits in the CPU cache.
_MATCHES_PER_BATCH = 2**16

_RATING_STAT_COLUMNS = ["n", "total", "squares"]


class _UserHistories(NamedTuple):
    """Concatenated, dictionary-encoded user histories of the given ``lengths``.

    For each cell, ``movie`` is an index into the sorted ``ids`` and ``code`` is a column index
    into ``stars``, which has one row for each of `_RATING_STAT_COLUMNS`.
    """

    lengths: np.ndarray
    movie: np.ndarray
    code: np.ndarray
    ids: np.ndarray
    stars: np.ndarray


def top_k_candidates(cells: DataFrame, k: int) -> DataFrame:
    """Return a superset of the top ``k`` similarities per ``movie_a``; callers rank and limit it."""
    by_user = cells.select(*CELL_KEYS, *_RATING_STAT_COLUMNS).repartition(
        block_count(cells), "user_id"
    )
    packed_histories = materialize(by_user.mapInArrow(_pack_histories, "parcel binary"))
    workloads = (
        mapped(packed_histories, _compute_movie_workloads, "movie long, load long")
        .groupBy("movie")
        .sum("load")
    )
    hot_movie = when(col("sum(load)") > _HOT_KEY_MATCH_THRESHOLD, col("movie"))
    matches, hot_ids = workloads.agg(
        F.sum("sum(load)"), collect_list(hot_movie)
    ).first()
    matches, hot_ids = matches or 1, np.array(hot_ids, np.int64)

    num_waves = partners.wave_count(matches)
    num_cores = cells.sparkSession.sparkContext.defaultParallelism
    num_tasks = num_cores * ceil(matches / num_waves / num_cores / _MATCHES_PER_BLOCK)
    num_blocks = num_waves * num_tasks
    candidates = [
        materialize(
            _search_wave(
                packed_histories,
                range(start, start + num_tasks),
                num_blocks,
                hot_ids,
                k,
            )
        )
        for start in range(0, num_blocks, num_tasks)
    ]
    if len(hot_ids):
        candidates.append(materialize(_sum_hot_pairs(packed_histories, hot_ids)))
    return similarity.similarities_from_sums(reduce(DataFrame.union, candidates))


def _search_wave(
    packed_histories: DataFrame,
    wave: range,
    num_blocks: int,
    hot_ids: np.ndarray,
    k: int,
) -> DataFrame:
    """Return the cosine sums of the top-k candidate pairs for the blocks in ``wave``."""

    def assign_blocks(ids: np.ndarray) -> np.ndarray:
        return np.where(pd.Index(ids).isin(hot_ids), -1, block_of(ids, num_blocks))

    def route_histories(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for payload in _iter_payloads(batches):
            lengths, deltas, codes, stats = unpack(payload)
            starts = lengths.cumsum() - lengths
            block_ids = assign_blocks(_movies(lengths, deltas))
            wave_idx = np.flatnonzero(
                (block_ids >= wave.start) & (block_ids < wave.stop)
            )
            users = np.repeat(np.arange(len(lengths)), lengths)[wave_idx]
            route_keys = np.sort(block_ids[wave_idx] * len(lengths) + users)
            target_blocks, users = np.divmod(
                route_keys[opens_run(route_keys)], len(lengths)
            )
            for start, count in zip(*runs_of(target_blocks)):
                block_users = users[start : start + count]
                cell_idx = spans(starts[block_users], lengths[block_users])
                block_payload = _serialize_histories(
                    lengths[block_users],
                    deltas[cell_idx],
                    codes[cell_idx],
                    stats.reshape(3, -1),
                )
                yield pa.record_batch(
                    {"block": [target_blocks[start]], "parcel": [block_payload]}
                )

    def search_block(batches: Iterable[pa.RecordBatch]) -> Iterator[list[np.ndarray]]:
        batches = list(filter(len, batches))
        if not batches:
            return
        histories = _deserialize_histories(_iter_payloads(batches))
        ids = histories.ids
        block_ids = assign_blocks(histories.ids)
        is_hot = block_ids < 0
        hot_candidates = []
        remaining_capacity = _MATCHES_PER_BATCH
        for a, b, sums in _pair_sums(
            histories, block_ids == batches[0]["block"][0].as_py()
        ):
            yield _to_id_columns(ids, *best_pairs(a, b, sums, k))
            hot_idx = np.flatnonzero(is_hot[b])
            hot_candidates.append((b[hot_idx], a[hot_idx], sums[:, hot_idx]))
            remaining_capacity -= len(hot_idx)
            if remaining_capacity < 0:
                hot_candidates = [_merge_top_k(hot_candidates, k)]
                remaining_capacity = _MATCHES_PER_BATCH + len(hot_candidates[0][0])
        yield _to_id_columns(ids, *_merge_top_k(hot_candidates, k))

    routed = packed_histories.mapInArrow(route_histories, "block long, parcel binary")
    partitioned = routed.repartitionById(
        len(wave), (col("block") - wave.start).cast("int")
    )
    return mapped(partitioned, search_block, PAIR_SUMS)


def _sum_hot_pairs(packed_histories: DataFrame, hot_ids: np.ndarray) -> DataFrame:
    """Return the cosine sums of all pairs of hot movies by merging per-payload partial sums."""

    def compute_partial_sums(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[list[np.ndarray]]:
        for payload in _iter_payloads(batches):
            lengths, movie, code, ids, stats = _deserialize_histories([payload])
            is_hot = np.isin(ids, hot_ids)
            is_hot_cell = is_hot[movie]
            lengths = np.add.reduceat(
                is_hot_cell, lengths.cumsum() - lengths, dtype=np.int64
            )
            histories = _UserHistories(
                lengths, movie[is_hot_cell], code[is_hot_cell], ids, stats
            )
            yield from (
                _to_id_columns(ids, *pairs) for pairs in _pair_sums(histories, is_hot)
            )

    return similarity.sum_cosine_terms(
        mapped(packed_histories, compute_partial_sums, PAIR_SUMS)
    )


def _pack_histories(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Serialize a partition's complete user histories into one payload.

    Single-movie histories are dropped because they produce no pairs.
    """
    batches = list(filter(len, batches))
    if not batches:
        return
    cells = pa.Table.from_batches(batches)
    users = cells["user_id"].to_numpy()
    movies = cells["movie_id"].to_numpy()
    order = np.argsort(
        pd.factorize(users)[0] * len(movies) + pd.factorize(movies, sort=True)[0]
    )
    _, lengths = runs_of(users[order])
    order = order[np.repeat(lengths > 1, lengths)]
    lengths = lengths[lengths > 1]
    if not len(order):
        return
    movies = movies[order]
    starts = lengths.cumsum() - lengths
    deltas = np.diff(movies, prepend=0)
    deltas[starts] = movies[starts]
    codes = np.zeros(len(cells), np.int64)
    for name in _RATING_STAT_COLUMNS:
        value_codes, values = pd.factorize(
            cells[name].to_numpy(), use_na_sentinel=False
        )
        codes, combinations = pd.factorize(codes * len(values) + value_codes)
    stats = np.empty((len(_RATING_STAT_COLUMNS), len(combinations)))
    for row, name in zip(stats, _RATING_STAT_COLUMNS):
        row[codes] = cells[name].to_numpy()
    yield pa.record_batch(
        {"parcel": [_serialize_histories(lengths, deltas, codes[order], stats)]}
    )


def _serialize_histories(
    lengths: np.ndarray, deltas: np.ndarray, codes: np.ndarray, stats: np.ndarray
) -> bytes:
    """Serialize histories as sorted, delta-encoded movie ids plus the rating stats they use."""
    is_used = np.zeros(stats.shape[1], bool)
    is_used[codes] = True
    code_map = (is_used.cumsum() - is_used).astype(np.min_scalar_type(is_used.sum()))
    return pack(lengths, deltas, code_map[codes], stats[:, is_used].ravel())


def _iter_payloads(batches: Iterable[pa.RecordBatch]) -> Iterator[bytes]:
    return (payload.as_py() for batch in batches for payload in batch["parcel"])


def _movies(lengths: np.ndarray, deltas: np.ndarray) -> np.ndarray:
    """Decode delta-encoded movie ids. The subtraction cancels any 64-bit overflow in the cumsum."""
    totals = deltas.cumsum()
    starts = lengths.cumsum() - lengths
    return totals - np.repeat(totals[starts] - deltas[starts], lengths)


def _deserialize_histories(payloads: Iterable[bytes]) -> _UserHistories:
    lengths, movies, codes, stats, code_offset = [], [], [], [], 0
    for sizes, deltas, local_codes, values in map(unpack, payloads):
        lengths.append(sizes)
        movies.append(_movies(sizes, deltas))
        codes.append(local_codes.astype(np.int32) + code_offset)
        stats.append(values.reshape(3, -1))
        code_offset += stats[-1].shape[1]
    movies = pa.chunked_array(movies).dictionary_encode().chunks
    ids, inverse = np.unique(movies[-1].dictionary.to_numpy(), return_inverse=True)
    inverse = inverse.astype(np.int32)
    movies = np.concatenate([inverse[chunk.indices.to_numpy()] for chunk in movies])
    return _UserHistories(
        np.concatenate(lengths), movies, np.concatenate(codes), ids, np.hstack(stats)
    )


def _compute_movie_workloads(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[list[np.ndarray]]:
    """Yield, per payload, the total length of the histories that contain each movie."""
    for payload in _iter_payloads(batches):
        lengths, movie, _, ids, _ = _deserialize_histories([payload])
        yield [ids, np.bincount(movie, np.repeat(lengths, lengths)).astype(np.int64)]


def _pair_sums(
    histories: _UserHistories, is_source: np.ndarray
) -> Iterator[tuple[np.ndarray, ...]]:
    """Yield each source movie's pairs in ascending order, with summed `similarity.cosine_terms`.

    Each yielded batch contains all the pairs of one or more source movies.
    """
    lengths, movie, code, ids, (n, total, squares) = histories
    ends = lengths.cumsum()
    source_idx = np.flatnonzero(is_source[movie])
    order = np.argsort(movie[source_idx], kind="stable")
    users = np.searchsorted(ends, source_idx, "right")[order]
    source_idx = source_idx[order]
    sizes = lengths[users]
    starts = (ends - lengths)[users]
    bounds = np.append(runs_of(movie[source_idx])[0], len(source_idx))
    match_offsets = np.append(0, sizes.cumsum())[bounds]

    start = 0
    while start < len(bounds) - 1:
        end = max(
            start + 1,
            np.searchsorted(
                match_offsets, match_offsets[start] + _MATCHES_PER_BATCH, "right"
            )
            - 1,
        )
        batch = slice(bounds[start], bounds[end])
        start = end
        cell_idx = spans(starts[batch], sizes[batch])
        a = np.repeat(movie[source_idx[batch]], sizes[batch])
        b = movie[cell_idx]
        # Sorting the pair key and index packed into one integer is several times faster than argsort.
        index_bits = len(cell_idx).bit_length()
        pair_keys = (
            np.repeat(
                opens_run(movie[source_idx[batch]]).cumsum() * len(ids), sizes[batch]
            )
            + b
        )
        sort_keys = np.sort(
            (pair_keys << index_bits | np.arange(len(cell_idx)))[a != b]
        )
        order = sort_keys & ((1 << index_bits) - 1)
        is_group_start = opens_run(sort_keys >> index_bits)
        code_a = np.repeat(code[source_idx[batch]].astype(np.int64), sizes[batch])[
            order
        ]
        code_b = code[cell_idx].astype(np.int64)[order]
        n_a, n_b, group_ids, first_idx = (
            n[code_a],
            n[code_b],
            is_group_start.cumsum() - 1,
            order[np.flatnonzero(is_group_start)],
        )
        terms = (
            total[code_a] * total[code_b],
            squares[code_a] * n_b,
            n_a * squares[code_b],
            n_a * n_b,
        )
        yield a[first_idx], b[first_idx], np.array(
            [np.bincount(group_ids, term) for term in terms], float
        )


def _merge_top_k(
    candidates: list[tuple[np.ndarray, ...]], k: int
) -> tuple[np.ndarray, ...]:
    a, b, sums = (np.concatenate(parts, axis=-1) for parts in zip(*candidates))
    order = np.argsort(a, kind="stable")
    return best_pairs(a[order], b[order], sums[:, order], k)


def _to_id_columns(
    ids: np.ndarray, a: np.ndarray, b: np.ndarray, sums: np.ndarray
) -> list[np.ndarray]:
    return pair_columns(ids[a], ids[b], sums)
