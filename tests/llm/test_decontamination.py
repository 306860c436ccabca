import random
import re

import pytest

from reelwise.llm.decontamination import drop_contaminated, find_contamination
from tests.llm.support import (
    make_documents_df,
    sort_rows,
    random_text,
    random_words,
    make_edge_case_documents,
    with_conflicting_columns,
)
from tests.support import final_plan, make_df, collect_sorted

ITEM_SCHEMA = "item_id long, text string"


def brute_force(rows, items, ngram_size):
    def tokenize(text):
        return re.findall(
            rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower()
        )

    ngram_index = {}
    for item_id, text in items:
        words = tokenize(text)
        for start in range(max(len(words) - ngram_size + 1, 1) if words else 0):
            ngram_index.setdefault(tuple(words[start : start + ngram_size]), set()).add(
                item_id
            )
    result = []
    for doc_id, text in rows:
        words = tokenize(text)
        matched_positions = set()
        matched_ids = set()
        for length in set(map(len, ngram_index)):
            for start in range(len(words) - length + 1):
                if item_ids := ngram_index.get(tuple(words[start : start + length])):
                    matched_positions.update(range(start, start + length))
                    matched_ids |= item_ids - {None}
        result.append(
            (doc_id, len(words), len(matched_positions), sorted(map(str, matched_ids)))
        )
    return sort_rows(result)


@pytest.mark.parametrize("automaton_bytes", [2**20, 1_000])
def test_matches_brute_force_with_single_or_multiple_automata(spark, automaton_bytes):
    rng = random.Random(1)
    items = [(n, random_text(rng.randint(2, 8), n, vocabulary=6)) for n in range(12)]
    items += [
        items[0],
        (20, items[1][1]),
        (None, "w1 w1"),
        (21, None),
        (22, "?!"),
        (23, "BYTE"),
    ]
    items += [(24, random_text(60, "shared"))]
    rows = [
        (
            n,
            rng.choice([" ", ", ", "_", "\n"])
            .join(random_words(n, f"d{n}", 6))
            .title(),
        )
        for n in range(80)
    ] + make_edge_case_documents()
    docs = with_conflicting_columns(make_documents_df(spark, rows))
    benchmark = with_conflicting_columns(make_df(spark, items, ITEM_SCHEMA))
    result = find_contamination(docs, benchmark, 4, automaton_bytes=automaton_bytes)
    assert collect_sorted(
        result, "doc_id", "n_words", "n_hit", "item_ids"
    ) == brute_force(rows, items, 4)


def test_span_offsets_refer_to_original_text(spark):
    # The question and answer are synthetic.
    items = [(7, "Où est Velmok?", "by the sea")]
    benchmark = make_df(spark, items, "item_id long, question string, answer string")
    text = "Été \U0001f600: où  est, VELMOK! It lies By-The-Sea; nearby the seaside."
    docs = make_documents_df(spark, [(1, "é by"), (2, "the sea"), (3, text)])
    result = find_contamination(docs, benchmark, fields=["question", "answer"])
    first, second, third = sorted(result.collect())
    assert (first.spans, second.spans, third.item_ids) == ([], [], ["7"])
    assert [text[span.start : span.end] for span in third.spans] == [
        "où  est, VELMOK",
        "By-The-Sea",
    ]
    assert [(span.first_word, span.end_word) for span in third.spans] == [
        (2, 5),
        (7, 10),
    ]
    plan = final_plan(result)
    assert "Exchange" not in plan and plan.count("ArrowEvalPython") == 1


def test_empty_benchmark_drops_no_documents(spark):
    docs = with_conflicting_columns(
        make_documents_df(spark, make_edge_case_documents())
    )
    assert collect_sorted(
        drop_contaminated(docs, make_df(spark, [], ITEM_SCHEMA))
    ) == collect_sorted(docs)
