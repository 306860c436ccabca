import random
from collections import Counter

import pytest

from reelwise.llm.substrings import remove_repeated_substrings
from tests.llm.support import (
    make_documents_df,
    sort_rows,
    random_words,
    make_edge_case_documents,
    with_conflicting_columns,
)
from tests.support import collect_sorted


def brute_force(rows, size):
    def get_words_and_ngrams(text):
        words = (text or "").encode().split()
        return words, [
            b" ".join(words[pos : pos + size]) for pos in range(len(words) - size + 1)
        ]

    counts = Counter(
        ngram for _, text in set(rows) for ngram in get_words_and_ngrams(text)[1]
    )
    result = []
    for doc_id, text in rows:
        words, ngrams = get_words_and_ngrams(text)
        removed_positions = {
            pos + i
            for pos, ngram in enumerate(ngrams)
            if counts[ngram] > 1
            for i in range(size)
        }
        retained_words = [
            word for pos, word in enumerate(words) if pos not in removed_positions
        ]
        result.append(
            (
                doc_id,
                len(words),
                len(removed_positions),
                retained_words,
                sorted(removed_positions),
            )
        )
    return sort_rows(result)


def make_overlapping_corpus(size):
    """Generate texts with overlapping shared spans of near-threshold lengths, plus periodic texts."""
    rng = random.Random(size)
    source = random_words(1_200, "source")
    texts = [source, source, ["la"] * (size + 1), ["lo"] * size, ["a", "b", "c"] * size]
    for i in range(120):
        words = []
        for part in range(rng.randint(1, 4)):
            start = rng.randrange(3 * size)
            shared_span = random_words(5 * size, part)[
                start : start + rng.randint(size - 3, 2 * size)
            ]
            words += (
                random_words(rng.randint(0, 9), f"{i}.{part}", vocabulary=3)
                + shared_span
            )
        texts.append(words)
    return [(i, rng.choice([" ", "\n", " \t"]).join(w)) for i, w in enumerate(texts)]


@pytest.mark.parametrize("size, anchor_words", [(35, 12), (9, 2), (6, 12)])
def test_substring_dedup_matches_brute_force(spark, size, anchor_words):
    rows = make_overlapping_corpus(size) + make_edge_case_documents()
    result = remove_repeated_substrings(
        with_conflicting_columns(make_documents_df(spark, rows)), size, anchor_words
    )
    assert brute_force(rows, size) == sort_rows(
        (
            row.doc_id,
            row.n_words,
            row.n_removed,
            (row.kept_text or "").encode().split(),
            [pos for span in row.spans for pos in range(*span)],
        )
        for row in result.collect()
    )


def test_substring_dedup_preserves_whitespace_and_is_case_sensitive(spark):
    rows = [
        (1, " keep\tthis a b c\nand  this "),
        (2, "a b  c"),
        (3, "A b c"),
        (4, None),
    ]
    assert collect_sorted(
        remove_repeated_substrings(make_documents_df(spark, rows), 3, 2)
    ) == [
        (1, 7, 3, [(2, 5)], " keep\tthis and  this "),
        (2, 3, 3, [(0, 3)], ""),
        (3, 3, 0, [], "A b c"),
        (4, 0, 0, [], None),
    ]
