"""Small synthetic corpora and helpers for the LLM tests."""

import random

from pyspark.sql.functions import lit

from tests.support import make_df

DOCUMENT_SCHEMA = "doc_id long, text string"

# Column names that the operators use internally.
_CONFLICTING_COLUMNS = (
    "doc row key node size digest hits own draw copy stream spans lines line first last rank count "
    "score prediction n_words n_tokens component_id kept rate copies part chat vector sequence"
).split()


def make_documents_df(spark, rows):
    return make_df(spark, rows, DOCUMENT_SCHEMA)


def with_conflicting_columns(df):
    return df.withColumns(
        {name: lit("extra") for name in [*_CONFLICTING_COLUMNS, "with.dot"]}
    )


def random_words(count, seed, vocabulary=100_000):
    rng = random.Random(seed)
    return [f"w{rng.randrange(vocabulary)}" for _ in range(count)]


def random_text(count, seed, vocabulary=100_000):
    return " ".join(random_words(count, seed, vocabulary))


def make_edge_case_documents():
    """Return rows with nulls, blanks, duplicates, special characters and one very long text."""
    shared_text = random_text(60, "shared")
    long_text = random_text(200_000, "long")
    return [
        (-1, None),
        (-2, ""),
        (-3, " \t\r\n\x0b\x0c"),
        (None, None),
        (None, shared_text),
        (None, random_text(50, "no id")),
        (-4, shared_text),
        (-4, random_text(50, "reused id")),
        (-5, random_text(50, "repeated row")),
        (-5, random_text(50, "repeated row")),
        (-6, "Élan ÉLAN \U0001f600 nul\x00byte " + "x" * 5_000),
        (2**62, f"{long_text}\n{shared_text}"),
    ]


def sort_rows(rows):
    """Sort tuples in the same order as `tests.support.collect_sorted`."""
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])


def connected_components(node_count, edges):
    """Return each node's connected component as a set of node indices."""
    components = [{node} for node in range(node_count)]
    for a, b in edges:
        if components[a] is not components[b]:
            components[a] |= components[b]
            for member in components[b]:
                components[member] = components[a]
    return components


def min_id(ids):
    return min((value for value in ids if value is not None), default=None)


def levenshtein(first, second):
    row = list(range(len(second) + 1))
    for i, a in enumerate(first, start=1):
        prev_row, row = row, [i]
        for j, b in enumerate(second, start=1):
            row.append(min(prev_row[j] + 1, row[-1] + 1, prev_row[j - 1] + (a != b)))
    return row[-1]
