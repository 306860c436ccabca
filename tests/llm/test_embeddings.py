import math

import numpy as np
import pytest

from reelwise.llm.embeddings import (
    GraphIndexConfig,
    _search_shards,
    _assign_shards,
    link_similar_vectors,
)
from reelwise.llm.links import link_counts, find_roots
from reelwise.llm.vector_cells import fit_codebooks, nearest_cells
from reelwise.llm.vector_crowds import NO_CLUSTER, assign_clusters, find_centres
from reelwise.llm.vector_graph import robust_prune
from tests.llm.support import connected_components, with_conflicting_columns
from tests.support import make_df, collect_sorted

VECTOR_SCHEMA = "vec_id long, embedding array<double>"


def l2_normalize(matrix):
    return matrix / np.linalg.norm(matrix, axis=1, keepdims=True)


def make_near_duplicate_vectors():
    """Generate noise, pairs on both sides of the threshold, and a loose and a tight cluster."""
    rng = np.random.default_rng(1)

    def perturb(centres, spread):
        return centres + spread * l2_normalize(rng.normal(size=centres.shape))

    noise = l2_normalize(rng.normal(size=(1_500, 48)))
    loose_cluster = perturb(noise[[-1] * 100], 0.33)
    tight_cluster = perturb(noise[[-2] * 700], 0.1)
    return np.vstack((noise, perturb(noise[:400], 0.47), loose_cluster, tight_cluster))


def test_links_have_no_false_positives_and_high_recall(spark):
    vectors = make_near_duplicate_vectors()
    vectors_df = make_df(spark, list(enumerate(vectors.tolist())), VECTOR_SCHEMA)
    result = sorted(
        link_similar_vectors(
            vectors_df, index=GraphIndexConfig(cell_vectors=200)
        ).collect()
    )
    adjacency = l2_normalize(vectors) @ l2_normalize(vectors).T >= 0.9
    expected = adjacency.sum(axis=1) - 1
    actual = np.array([row.n_links for row in result])
    assert (actual <= expected).all()
    for subset in (slice(1_500, 1_900), slice(1_900, 2_000), slice(2_000, None)):
        assert actual[subset].sum() >= 0.95 * expected[subset].sum() > 0
    components = connected_components(len(vectors), zip(*np.nonzero(adjacency)))
    assert all(row.component_id in components[row.vec_id] for row in result)
    assert (
        np.mean([row.component_id == min(components[row.vec_id]) for row in result])
        > 0.99
    )
    recall = (actual[expected > 0] / expected[expected > 0]).mean()
    assert result[0].audited_recall == pytest.approx(recall, abs=0.01)


def make_clustered_vectors():
    """Generate two dense clusters with a few cross-links, border points around the first, and noise."""
    rng = np.random.default_rng(2)
    first_centre, offset = l2_normalize(rng.normal(size=(2, 48)))
    second_centre = first_centre + 0.55 * offset
    groups = [
        (first_centre, 0.1, 1_500),
        (second_centre, 0.1, 500),
        (first_centre, 0.47, 60),
        (0, 1, 2_000),
    ]
    return np.vstack(
        [
            centre + spread * l2_normalize(rng.normal(size=(size, 48)))
            for centre, spread, size in groups
        ]
    )


def test_cluster_spanning_many_cells_keeps_internal_and_external_links(spark):
    vectors = make_clustered_vectors()
    vectors = np.vstack((vectors, vectors[:5]))
    vectors_df = make_df(spark, list(enumerate(vectors.tolist())), VECTOR_SCHEMA)
    config = GraphIndexConfig(cell_vectors=100, sample_vectors=1_000, attempts=1)
    result = sorted(link_similar_vectors(vectors_df, index=config).collect())
    expected = (l2_normalize(vectors) @ l2_normalize(vectors).T >= 0.9).sum(axis=1) - 1
    actual = np.array([row.n_links for row in result])
    assert (actual <= expected).all()
    for start, end, n_internal in (
        (0, 1_500, 1_504),
        (1_500, 2_000, 499),
        (2_000, 2_060, 0),
    ):
        assert actual[start:end].min() >= n_internal
        assert (
            (actual[start:end] - n_internal).sum()
            >= 0.95 * (expected[start:end] - n_internal).sum()
            > 0
        )
    assert {row.component_id for row in result[:1_500]} == {0}


def test_single_cluster_links_only_vectors_of_same_dimension(spark):
    rows = [(n, [1.0, n / 1_000]) for n in range(40)] + [(40, [1.0, 0.0, 0.0])]
    result = link_similar_vectors(
        make_df(spark, rows, VECTOR_SCHEMA), index=GraphIndexConfig(cell_vectors=8)
    )
    expected = [*((n, 39, 0) for n in range(40)), (40, 0, 40)]
    assert collect_sorted(result, "vec_id", "n_links", "component_id") == expected


@pytest.mark.parametrize("threshold", [0.5, 0.9, 0.99])
def test_all_pairs_within_cluster_meet_threshold(threshold):
    vectors = l2_normalize(np.random.default_rng(3).normal(size=(2_000, 2)))
    centres = find_centres(vectors.astype(np.float32), threshold, 20)
    cluster_ids = assign_clusters(vectors, centres, threshold)
    same_cluster = (cluster_ids[:, None] == cluster_ids) & (cluster_ids != NO_CLUSTER)
    assert threshold <= (vectors @ vectors.T)[same_cluster].min() < threshold + 0.01


def test_low_recall_index_triggers_warning_and_rebuild(spark):
    vectors_df = make_df(
        spark,
        list(enumerate(make_near_duplicate_vectors()[:1_900].tolist())),
        VECTOR_SCHEMA,
    )
    low_recall_config = GraphIndexConfig(cell_vectors=30, overlap=1, sample_vectors=300)
    with pytest.warns(UserWarning, match="audited links"):
        assert (
            link_similar_vectors(
                vectors_df, index=low_recall_config._replace(attempts=1)
            )
            .first()
            .audited_recall
            < 0.9
        )
    assert (
        link_similar_vectors(vectors_df, index=low_recall_config._replace(attempts=4))
        .first()
        .audited_recall
        >= 0.95
    )


def test_dense_cluster_does_not_inflate_audited_recall(spark):
    rng = np.random.default_rng(4)
    noise = l2_normalize(rng.normal(size=(1_000, 48)))
    near_duplicates = noise[:50] + 0.42 * l2_normalize(rng.normal(size=(50, 48)))
    cluster = noise[-1] + 0.1 * l2_normalize(rng.normal(size=(1_500, 48)))
    vectors_df = make_df(
        spark,
        list(enumerate(np.vstack((near_duplicates, noise, cluster)).tolist())),
        VECTOR_SCHEMA,
    )
    low_recall_config = GraphIndexConfig(cell_vectors=30, overlap=1, sample_vectors=600)

    def get_true_and_audited_recall(attempts):
        result = link_similar_vectors(
            vectors_df, index=low_recall_config._replace(attempts=attempts)
        )
        return (
            result.filter("vec_id < 50")
            .selectExpr("avg(n_links)", "max(audited_recall)")
            .first()
        )

    with pytest.warns(UserWarning, match="audited links"):
        true_recall, audited_recall = get_true_and_audited_recall(1)
    assert true_recall < 0.9 and audited_recall == pytest.approx(true_recall)
    assert min(get_true_and_audited_recall(4)) >= 0.95


def test_link_missed_in_first_shared_cell_is_recovered_from_later_cells(spark):
    # Without edges a search finds only the medoid. In cell 0 that is node 3, which has no links.
    rows = [
        (1, [1.0, 0.0], [0, 1, 2]),
        (2, [1.0, 0.1], [0, 1, 2]),
        (3, [0.0, 1.0], [0, 3, 4]),
        (4, [-1.0, 0.5], [0, 5, 6]),
    ]
    assigned_df = make_df(
        spark, rows, "node long, vector array<double>, cells array<long>"
    )
    assigned_df = assigned_df.selectExpr(
        "*",
        "struct(node AS high, node AS low) AS digest",
        "1L AS copies",
        "2 AS dimensions",
        f"{NO_CLUSTER}L AS crowd",
    )
    graph_df = assigned_df.selectExpr("node", "array(node) AS neighbours")
    links_df = _search_shards(
        _assign_shards(assigned_df, GraphIndexConfig()),
        graph_df,
        0.9,
        GraphIndexConfig(),
    )
    assert collect_sorted(find_roots(links_df), "root", "node") == [(1, 2)]
    assert collect_sorted(link_counts(links_df), "node", "links") == [(1, 1), (2, 1)]


def test_handles_edge_case_rows(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [math.nan, 1.0],
        [1.0, -math.inf],
    ]
    rows = [(10 + n, vector) for n, vector in enumerate(invalid_vectors * 2)]
    rows += [
        (1, [3.0, 4.0]),
        (1, [3.0, 4.0]),
        (None, [3e300, 4e300]),
        (2, [0.0, 1e-300]),
    ]
    rows += [(3, [3.0, 4.0, 0.0]), (4, [-3.0, -4.0]), (None, None), (5, [1.0] * 5_000)]
    result = link_similar_vectors(
        with_conflicting_columns(make_df(spark, rows, VECTOR_SCHEMA)), 0.79
    )
    assert collect_sorted(result, "vec_id", "n_links", "component_id", "kept") == [
        (None, 0, None, True),
        (None, 3, 1, False),
        (1, 3, 1, True),
        (1, 3, 1, True),
        (2, 3, 1, False),
        *((n, 0, n, True) for n in (3, 4, 5, *range(10, 22))),
    ]


def test_cosine_threshold_is_inclusive(spark):
    rows = [(1, [0.0, 1.0]), (2, [3.0, 4.0]), (3, [-3.0, 4.0 - 1e-9])]
    result = link_similar_vectors(make_df(spark, rows, VECTOR_SCHEMA), 0.8)
    assert collect_sorted(result, "vec_id", "component_id") == [(1, 1), (2, 1), (3, 3)]


def test_robust_prune_drops_candidates_reachable_via_closer_neighbour():
    points = np.array([0.0, 1.0, 1.1, -2.0, 50.0])
    squared_distances = (points[:, None] - points) ** 2 + np.diag([np.inf] * 5)
    assert robust_prune(squared_distances, np.tile(np.arange(5), (5, 1)), 4)[
        0
    ].tolist() == [1, 3, 4, 0]


def test_small_codebooks_produce_many_distinct_cells():
    vectors = l2_normalize(np.random.default_rng(1).normal(size=(5_000, 16)))
    codebooks = fit_codebooks(vectors, 900)
    cells = nearest_cells(vectors, codebooks, 4)
    assert [len(centres) for centres in codebooks] == [30, 30]
    assert len(np.unique(cells)) > 700 and all(
        len(set(cell_ids)) == 4 for cell_ids in cells
    )
