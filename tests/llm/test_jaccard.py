import random
from collections import Counter
from contextlib import contextmanager
from itertools import combinations
from unittest.mock import patch

import pytest

from reelwise.llm import jaccard, links
from tests.llm.support import (
    connected_components,
    make_documents_df,
    sort_rows,
    min_id,
    random_text,
    random_words,
    make_edge_case_documents,
    with_conflicting_columns,
)
from tests.support import make_df, collect_sorted

COLUMNS = ["doc_id", "n_shingles", "component_id", "n_links"]


def brute_force(rows, shingle_size=5, threshold_percent=80):
    shingles = []
    for _, text in rows:
        words = (text or "").encode().lower().split()
        starts = range(max(len(words) - shingle_size + 1, 1) if words else 0)
        shingles.append(
            {tuple(words[start : start + shingle_size]) for start in starts}
        )
    edges = [
        (a, b)
        for a, b in combinations(range(len(rows)), 2)
        if (overlap := len(shingles[a] & shingles[b]))
        and 100 * overlap
        >= threshold_percent * (len(shingles[a]) + len(shingles[b]) - overlap)
    ]
    degrees = Counter(node for edge in edges for node in edge)
    components = connected_components(len(rows), edges)
    return sort_rows(
        (
            doc_id,
            len(shingles[i]),
            min_id(rows[member][0] for member in components[i]),
            degrees[i],
        )
        for i, (doc_id, _) in enumerate(rows)
    )


def make_near_duplicate_chains(seed):
    """Generate chains of edited copies on both sides of the threshold, many sharing a footer."""
    rng, texts = random.Random(seed), []
    for chain_id in range(25):
        words = random_words(rng.choice([2, 6, 30, 80, 200]), chain_id, vocabulary=40)
        for _ in range(rng.randint(1, 14)):
            pos = rng.randrange(len(words) + 1)
            words[pos : pos + rng.randint(0, 1)] = random_words(rng.randint(0, 2), pos)
            texts.append(" ".join(words + random_words(rng.choice([0, 12]), "footer")))
    rng.shuffle(texts)
    return list(enumerate(texts))


@contextmanager
def counted_tiles():
    """Yield a list that records the tile count of each join pass."""
    tile_counts = []
    original_partial_overlaps = jaccard._partial_overlaps

    def partial_overlaps_spy(pairs, segments):
        tile_counts.append(pairs.count())
        return original_partial_overlaps(pairs, segments)

    with patch.object(jaccard, "_partial_overlaps", partial_overlaps_spy):
        yield tile_counts


@pytest.mark.parametrize("size, percent, block_nodes", [(5, 80, 256), (2, 55, 3)])
def test_jaccard_join_matches_brute_force(spark, size, percent, block_nodes):
    rows = make_near_duplicate_chains(percent) + make_edge_case_documents()
    rows.append((1_000, rows[-1][1].upper() + " a long near copy"))
    docs = with_conflicting_columns(make_documents_df(spark, rows))
    result = jaccard.jaccard_join(docs, size, percent, block_nodes)
    assert collect_sorted(result, *COLUMNS) == brute_force(rows, size, percent)


def test_threshold_is_inclusive_and_components_are_transitive(spark):
    words = random_words(40, 1)
    rows = [(count, " ".join(words[: count + 4])) for count in (16, 20, 25, 32)]
    rows += [(1, "Short Text"), (2, "short\ttext\n"), (3, "short"), (4, "É"), (5, "é")]
    assert collect_sorted(
        jaccard.jaccard_join(make_documents_df(spark, rows)), *COLUMNS, "kept"
    ) == [
        (1, 1, 1, 1, True),
        (2, 1, 1, 1, False),
        (3, 1, 3, 0, True),
        (4, 1, 4, 0, True),
        (5, 1, 5, 0, True),
        (16, 16, 16, 1, True),
        (20, 20, 16, 2, False),
        (25, 25, 16, 1, False),
        (32, 32, 32, 0, True),
    ]


def test_boilerplate_and_exact_duplicates_produce_no_tiles(spark):
    footer = random_text(60, "footer")
    rows = [
        (doc_id, f"{random_text(40, min(doc_id, 300))} {footer}")
        for doc_id in range(900)
    ]
    with counted_tiles() as tile_counts:
        deduplicated_df = jaccard.drop_near_duplicates(make_documents_df(spark, rows))
    assert tile_counts == [0]
    assert collect_sorted(deduplicated_df) == rows[:301]


def test_templated_documents_are_joined_once_and_keep_all_links(spark):
    def fill_template(template_seed, n_words, count):
        body = random_text(104, template_seed)
        return [
            f"{body} {random_text(n_words, f'{template_seed} {n_words} {n}', 10**9)}"
            for n in range(count)
        ]

    texts = [
        *fill_template("all linked", 2, 300),
        *fill_template("all linked", 2, 5),
        *fill_template("all linked", 9, 40),
        *fill_template("linked only through the blank form", 20, 40),
        *fill_template("linked only through the blank form", 0, 2),
        *fill_template("not linked", 20, 40),
    ]
    random.Random(1).shuffle(texts)
    rows = list(enumerate(texts))
    with counted_tiles() as tile_counts:
        result = jaccard.jaccard_join(make_documents_df(spark, rows), block_nodes=4)
    assert collect_sorted(result, *COLUMNS) == brute_force(rows)
    assert tile_counts == [2]


def test_large_cluster_components_are_complete_and_need_few_tiles(spark):
    rng = random.Random(1)
    original = random_words(400, "original")

    def edit_words(words, n_edits):
        positions = rng.sample(range(len(words)), n_edits)
        return [f"{word}x" if i in positions else word for i, word in enumerate(words)]

    variants = [edit_words(original, 3) for _ in range(640)]
    variants += [edit_words(original, n_edits) for n_edits in range(7, 19)]
    # Add a chain that diverges from the cluster and is connected to it through a single member.
    variants.append(edit_words(variants[0], 8))
    for _ in range(3):
        variants.append(edit_words(variants[-1], 8))
    rng.shuffle(variants)
    rows = list(enumerate(map(" ".join, variants))) + make_edge_case_documents()[:-1]
    with counted_tiles() as tile_counts:
        result = jaccard.jaccard_join(
            make_documents_df(spark, rows), block_nodes=4, count_links=False
        )
    assert collect_sorted(result, *COLUMNS[:3]) == sort_rows(
        row[:3] for row in brute_force(rows)
    )
    assert "n_links" not in result.columns
    assert (
        len(tile_counts) == 2 and sum(tile_counts) < (640 / 4) ** 2 / 2 / 4
    ), tile_counts


def test_components_are_merged_across_tasks(spark):
    path = random.Random(1).sample(range(40), 40)
    summaries = make_df(
        spark, [(a, b, 1) for a, b in zip(path, path[1:])], links.LINK_SUMMARY_SCHEMA
    )
    nodes = make_df(
        spark, [(n, 1, 100 - n) for n in range(41)], "node long, copies long, name long"
    )
    with patch.object(links, "_EDGES_PER_TASK", 10):
        components = links.with_components(nodes, summaries, "name")
    assert collect_sorted(components, "node", "least_name") == [
        *((n, 61) for n in range(40)),
        (40, 60),
    ]
