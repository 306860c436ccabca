import random
from unittest.mock import patch

import numpy as np
import pytest

from reelwise.llm import lines as line_join
from reelwise.llm.edit_distance import within_edit_distance
from reelwise.llm.lines import remove_repeated_lines
from reelwise.llm.words import code_points
from tests.llm.support import (
    make_documents_df,
    levenshtein,
    random_text,
    with_conflicting_columns,
)
from tests.support import collect_sorted


def apply_random_edits(text, n_edits, rng, alphabet="abé\U0001f600"):
    for _ in range(n_edits):
        pos = rng.randint(0, len(text))
        text = (
            text[:pos] + rng.choice(["", *alphabet]) + text[pos + rng.randint(0, 1) :]
        )
    return text


@pytest.mark.parametrize("edits", [0, 1, 2, 3, 7, 30])
def test_banded_edit_distance_matches_full_levenshtein(edits):
    rng, texts = random.Random(edits), []
    for _ in range(800):
        alphabet = rng.choice(["a", "ab", "abcdefgh"])
        text = "".join(rng.choices(alphabet, k=rng.randint(0, 45)))
        texts += [text, apply_random_edits(text, rng.randint(0, 2 * edits + 2), rng)]
    pair_starts = np.arange(0, len(texts), 2)
    expected = [levenshtein(texts[i], texts[i + 1]) <= edits for i in pair_starts]
    assert (
        within_edit_distance(
            *code_points(texts), pair_starts, pair_starts + 1, edits
        ).tolist()
        == expected
    )
    assert (
        within_edit_distance(
            *code_points(texts), pair_starts + 1, pair_starts, edits
        ).tolist()
        == expected
    )


@pytest.mark.parametrize("edits, min_length, strip_lines", [(2, 32, 512), (3, 8, 2)])
def test_line_dedup_matches_brute_force(spark, edits, min_length, strip_lines):
    rng, lines = random.Random(edits), []
    for group_id in range(90):
        length = rng.choice([min_length, 32, 40, 64]) + rng.randint(-2, 2)
        line = "".join(rng.choices("abcdefghijklmnopqrstuvwxyz", k=length))
        lines += [
            (group_id, apply_random_edits(line, rng.randint(0, edits), rng))
            for _ in range(5)
        ]
    rng.shuffle(lines)

    def is_match(left, right):
        max_edits = edits if min(len(left), len(right)) >= min_length else 0
        return levenshtein(left, right) <= max_edits

    is_duplicate = [
        any(
            is_match(line, other)
            for other_group_id, other in lines[:i]
            if other_group_id == group_id
        )
        for i, (group_id, line) in enumerate(lines)
    ]
    starts = range(0, len(lines), 5)
    rows = [
        (start, "\n".join(line for _, line in lines[start : start + 5]))
        for start in starts
    ]
    result = remove_repeated_lines(
        make_documents_df(spark, rows), edits, min_length, strip_lines
    )
    assert collect_sorted(result, "doc_id", "removed_lines") == [
        (start, [line_no for line_no in range(5) if is_duplicate[start + line_no]])
        for start in starts
    ]


def test_short_lines_match_within_two_edits_by_default(spark):
    # The lines and their misspellings are synthetic test data.
    originals = ["All rights reserved here.", "Back to the top.", "Sign in", "OK"]
    variants = [
        "Al rights reserved here!",
        "Back to the top",
        "Sing in",
        "No",
        "",
        "Sign out",
    ]
    rows = [(1, "\n".join(originals)), (2, "\n".join(variants))]
    result = remove_repeated_lines(make_documents_df(spark, rows))
    assert collect_sorted(result, "doc_id", "removed_lines") == [
        (1, []),
        (2, [0, 1, 2, 3]),
    ]


@pytest.mark.parametrize("edits, strip_lines", [(1, 512), (2, 512), (2, 2), (4, 512)])
def test_line_dedup_matches_brute_force_across_line_lengths(spark, edits, strip_lines):
    rng, lines = random.Random(edits), []
    for length in [*range(1, 37)] * 2:
        line = "".join(rng.choices("abcdefghijklmnopqrstuvwxyz", k=length))
        lines += [
            line,
            line[edits:],
            apply_random_edits(line, edits, rng),
            apply_random_edits(line, edits + 1, rng),
        ]
    rng.shuffle(lines)

    def is_match(left, right):
        is_candidate = left and right and abs(len(left) - len(right)) <= edits
        return is_candidate and levenshtein(left, right) <= edits

    rows = list(enumerate(lines))
    result = remove_repeated_lines(
        make_documents_df(spark, rows), edits, strip_lines=strip_lines
    )
    assert collect_sorted(result, "doc_id", "n_removed") == [
        (i, int(any(is_match(line, other) for other in lines[:i]))) for i, line in rows
    ]


def test_near_duplicate_cluster_avoids_all_pairs_comparison_without_missing_matches(
    spark,
):
    rng = random.Random(1)
    original = "".join(rng.choices("abcdefghijklmnopqrstuvwxyz", k=40))
    cluster = [original[:-1] + chr(0x4E00 + i) for i in range(2_000)]
    # Each of these matches exactly one line in the cluster, which is itself removed as a duplicate.
    chained_duplicates = [
        f"{line[:20]}{n}{n}{line[22:]}" for n, line in enumerate(cluster[1_000:1_010])
    ]
    unmatched_lines = [original[:-5] + letter * 5 for letter in "ABCDEFGHIJ"]
    rows = list(enumerate(cluster + chained_duplicates + unmatched_lines))
    entry_counts = []
    original_search_tiles = line_join._search_tiles

    def search_tiles_spy(entries, max_edits):
        entry_counts.append(entries.count())
        return original_search_tiles(entries, max_edits)

    with patch.object(line_join, "_search_tiles", search_tiles_spy):
        result = remove_repeated_lines(make_documents_df(spark, rows), strip_lines=16)
    retained_rows = collect_sorted(
        result.filter("n_removed = 0"), "doc_id", "kept_text"
    )
    assert retained_rows == [rows[0], *rows[-len(unmatched_lines) :]]
    assert sum(entry_counts) < 20 * len(rows), entry_counts


def test_line_with_identical_shifted_segments_does_not_match_itself(spark):
    separator = "-" * 40
    toc_entry = "Preface " + "." * 30 + " 7"
    rows = [(1, f"{separator}\n{toc_entry}"), (2, f"{separator}-")]
    result = remove_repeated_lines(make_documents_df(spark, rows))
    assert collect_sorted(result, "doc_id", "removed_lines") == [(1, []), (2, [0])]


def test_handles_edge_case_rows(spark):
    long_text = random_text(200_000, 1)
    rows = [
        (None, "menu"),
        (1, None),
        (2, ""),
        (3, "\n \n menu\r\nown\n\nown"),
        (4, "twice"),
        (4, "twice"),
        (4, "menu"),
        (5, long_text),
        (6, f"x{long_text[:-1]}\nend"),
        (7, f"xyz{long_text}"),
    ]
    assert collect_sorted(
        remove_repeated_lines(with_conflicting_columns(make_documents_df(spark, rows)))
    ) == [
        (None, 1, 0, [], "menu"),
        (1, 0, 0, [], None),
        (2, 0, 0, [], ""),
        (3, 6, 2, [2, 5], "\n \nown\n"),
        (4, 1, 0, [], "twice"),
        (4, 1, 0, [], "twice"),
        (4, 1, 1, [0], ""),
        (5, 1, 0, [], long_text),
        (6, 2, 2, [0, 1], ""),  # "end" is two edits from "menu".
        (7, 1, 0, [], f"xyz{long_text}"),
    ]
