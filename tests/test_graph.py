import random

import pytest

from reelwise.operators import graph, matrix
from tests.support import make_df, make_ratings_df, collect_sorted


def test_component_root_of_long_chain_is_min_id(spark):
    ids = random.Random(0).sample(range(-200, 200), 300)
    chains = [ids[:200], ids[200:]]
    edges = [sorted(edge) for chain in chains for edge in zip(chain, chain[1:])]
    roots = graph.component_roots(make_df(spark, edges, "movie_a long, movie_b long"))
    expected = [
        (min(chain), movie)
        for chain in chains
        for movie in chain
        if movie != min(chain)
    ]
    assert collect_sorted(roots) == sorted(expected)


def test_k_core_prunes_until_convergence(spark):
    core = [(user, movie, 4.0) for user in (0, 1) for movie in (0, 1)]
    tail = [(user, movie, 1.0) for user in range(2, 7) for movie in (user - 1, user)]
    cells = matrix.materialize_latest_ratings(make_ratings_df(spark, core + tail))
    assert collect_sorted(graph.k_core(cells, min_ratings=2)) == core
