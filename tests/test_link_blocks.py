"""Tests for the correctness and shuffle volume of iterative algorithms over edge blocks."""

import tracemalloc
from collections import Counter, defaultdict
from unittest.mock import patch

import numpy as np
import pyarrow as pa
import pytest

from reelwise.models import communities
from reelwise.operators.matrix import CELL_KEYS
from reelwise.sources.workspace import materialize
from tests.support import make_ratings_df, collect_sorted
from tests.test_scaling import make_scattered_ratings, traffic


def make_skewed_cells():
    """Build loosely clustered (user, movie) pairs with skewed keys.

    Includes a hot movie, a hot user, single-movie users, and a movie rated only by such users.
    """
    rng = np.random.default_rng(5)
    cells = {
        (user, int(movie if rng.random() < 0.2 else user % 6 * 10 + movie % 10) - 20)
        for user in range(150)
        for movie in rng.integers(60, size=1 + user % 5)
    }
    cells |= {(user, 2**40) for user in range(0, 190, 3)} | {
        (-7, m) for m in range(-20, 25)
    }
    return sorted(cells | {(2**41, 777), (2**42, 777)})


def reference_communities(cells, passes):
    user_degrees = Counter(user for user, _ in cells)
    edges = [cell for cell in cells if user_degrees[cell[0]] > 1]

    def get_volumes(side, labels):
        return Counter(labels[edge[side]] for edge in edges)

    def propagate_labels(side, labels):
        votes = defaultdict(Counter)
        volumes = get_volumes(1 - side, labels)
        for edge in edges:
            votes[edge[side]][labels[edge[1 - side]]] += 1
        return {
            node: min(
                (counts.total() * volumes[c] / len(edges) - counts[c], c)
                for c in counts
            )[1]
            for node, counts in votes.items()
        }

    movie_labels = {movie: movie for _, movie in edges}
    for num_iterations in passes:
        for _ in range(num_iterations):
            user_labels = propagate_labels(0, movie_labels)
            movie_labels = propagate_labels(1, user_labels)
        user_vol, movie_vol = get_volumes(0, user_labels), get_volumes(1, movie_labels)
        edge_counts, targets = (
            Counter((user_labels[u], movie_labels[m]) for u, m in edges),
            {},
        )
        candidates = [
            (
                (user_vol[a] * movie_vol[b] + user_vol[b] * movie_vol[a]) / len(edges)
                - shared,
                b,
                a,
            )
            for a in user_vol & movie_vol
            for b in user_vol & movie_vol
            if (shared := edge_counts[a, b] + edge_counts[b, a])
            and (movie_vol[b], a) > (movie_vol[a], b)
        ]
        for loss, target, label in sorted(candidates):
            if loss < 0:
                targets.setdefault(label, target)
        merges = {
            label: target for label, target in targets.items() if target not in targets
        }
        movie_labels = {
            movie: merges.get(label, label) for movie, label in movie_labels.items()
        }

    groups = defaultdict(list)
    for movie in {movie for _, movie in cells}:
        groups[movie_labels.get(movie, movie)].append(movie)
    return sorted(
        (movie, min(group), len(group)) for group in groups.values() for movie in group
    )


@pytest.mark.parametrize("hot_degree", [3, 10**6])
def test_communities_match_reference_label_propagation(spark, hot_degree):
    cells = make_skewed_cells()
    ratings = make_ratings_df(spark, [(*cell, 3.0) for cell in cells + cells[:50]])
    with patch.object(communities, "_HOT_DEGREE", hot_degree):
        members = communities.detect_movie_communities(ratings, passes=(1, 1))
    assert collect_sorted(members) == reference_communities(cells, passes=(1, 1))


def test_movies_without_co_ratings_form_singleton_communities(spark):
    ratings = make_ratings_df(spark, [(1, 0, 3.0), (2, 0, 3.0), (3, 5, 3.0)])
    assert collect_sorted(
        communities.detect_movie_communities(ratings, passes=(1,))
    ) == [(0, 0, 1), (5, 5, 1)]


def test_label_propagation_and_merging_do_not_reshuffle_ratings(spark):
    ratings = make_scattered_ratings(spark, users=500, each=80, movies=400)
    with traffic(spark) as shuffle_metrics:
        communities.detect_movie_communities(ratings, passes=(2,)).collect()
    # Deduplication shuffles one row per rating.
    assert 0 < shuffle_metrics["rows"] < 2 * 500 * 80
