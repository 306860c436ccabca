"""Detect benchmark contamination in documents with an Aho-Corasick automaton.

Questions, answers and documents are normalised the same way: A-Z is lowercased, and runs of ASCII
punctuation or whitespace become a single space. The automaton holds every word n-gram in the
benchmark, so each text is scanned once within its partition, with no shuffle.
"""

from collections import defaultdict
from collections.abc import Iterator, Sequence
from functools import partial
from itertools import chain
from typing import NamedTuple

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    explode,
    length,
    lit,
    pmod,
    struct,
    xxhash64,
)

from reelwise.llm.arrays import (
    as_lists,
    to_struct_array,
    batched_udf,
    sizes_to_offsets,
    field,
    from_lists,
    merge_spans,
    offsets_to_row_indices,
)
from reelwise.llm.documents import text_column
from reelwise.llm.staging import stage_to_parquet
from reelwise.llm.words import ALPHANUMERIC, TokenizedTexts, split_words

_HITS_SCHEMA = (
    "n_words long, n_hit long, item_ids array<string>, "
    "spans array<struct<first_word long, end_word long, start long, end long>>"
)


class _Matcher(NamedTuple):
    """An automaton mapping windows to indices, plus each window's word count and item ids."""

    automaton: ahocorasick.Automaton
    word_counts: np.ndarray
    items: list[list[str]]


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    window_words: int = 10,
    fields: Sequence[str] = ("text",),
    automaton_bytes: int = 4 * 2**20,
) -> DataFrame:
    """Find every occurrence of ``window_words`` consecutive words of a benchmark item.

    ``benchmark`` has ``item_id`` and the text columns in ``fields``, such as a question and an
    answer. A field with fewer words forms a single window. If the windows' total size exceeds
    ``automaton_bytes``, they are hash-partitioned across several broadcast automata, with one pass
    each. An automaton takes roughly 60 times the size of its windows in memory.

    Returns one row per input row, with ``doc_id``, ``n_words``, ``n_hit`` (words inside a match),
    the distinct ``item_ids`` as sorted strings, and the matched ``spans``. Spans are half-open,
    zero-based word and character offsets into the original text.

    Null or empty texts and fields have no words, and long ones are not truncated. Each document row
    is scanned independently, regardless of its id. Duplicate items count once, a shared window
    matches all its items, and an item with a null id matches words but is not listed. Other columns
    are ignored. An empty benchmark matches nothing, and empty input yields empty output.
    """
    scanned = _scan(
        docs.select("doc_id", "text"), benchmark, window_words, fields, automaton_bytes
    )
    return scanned.select("row.doc_id", "hits.*")


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    window_words: int = 10,
    fields: Sequence[str] = ("text",),
    automaton_bytes: int = 4 * 2**20,
) -> DataFrame:
    """Return the rows in which `find_contamination` finds no match, with all columns unchanged."""
    scanned = _scan(docs, benchmark, window_words, fields, automaton_bytes)
    return scanned.filter("hits.n_hit = 0").select("row.*")


def _scan(
    docs: DataFrame,
    benchmark: DataFrame,
    window_words: int,
    fields: Sequence[str],
    max_bytes: int,
) -> DataFrame:
    if window_words < 1:
        raise ValueError("A window needs at least one word.")
    null_hits = lit(None).cast(f"struct<{_HITS_SCHEMA}>")
    rows = docs.select(struct("*").alias("row"), null_hits.alias("hits"))
    for pass_index, matcher in enumerate(
        _build_matchers(
            _extract_benchmark_windows(benchmark, window_words, fields), max_bytes
        )
    ):
        broadcast_matcher = docs.sparkSession.sparkContext.broadcast(tuple(matcher))
        scan_udf = batched_udf(partial(_add_hits, broadcast_matcher), _HITS_SCHEMA)
        hits = scan_udf(col("row.text").cast("string"), "hits.item_ids", "hits.spans")
        # Materialise the previous pass so that a task never holds several automata at once.
        rows = (stage_to_parquet(rows) if pass_index else rows).select(
            "row", hits.alias("hits")
        )
    return rows


def _extract_benchmark_windows(
    benchmark: DataFrame, window_words: int, fields: Sequence[str]
) -> DataFrame:
    """Return the distinct normalised windows per ``item_id``, padded with a space on each side."""

    def extract_windows(texts: pa.Array) -> pa.Array:
        words = split_words(texts, ALPHANUMERIC, lower=True)
        normalised, spaces = _normalise_words(words)
        return pa.array(
            [
                [
                    normalised[
                        spaces[start] : spaces[min(start + window_words, end)] + 1
                    ]
                    for start in range(
                        first, max(end - window_words + 1, min(first + 1, end))
                    )
                ]
                for first, end in zip(words.bounds[:-1], words.bounds[1:])
            ],
            pa.list_(pa.string()),
        )

    texts = explode(array(*(col(name).cast("string") for name in fields))).alias("text")
    return (
        benchmark.select(col("item_id").cast("string"), texts)
        .select(
            "item_id",
            batched_udf(extract_windows, "array<string>")(text_column()).alias(
                "windows"
            ),
        )
        .select("item_id", explode("windows").alias("window"))
        .distinct()
    )


def _build_matchers(windows: DataFrame, max_bytes: int) -> Iterator[_Matcher]:
    """Yield one or more matchers, each holding up to roughly ``max_bytes`` of windows."""
    windows = stage_to_parquet(windows)
    total_bytes = windows.agg(F.sum(length("window"))).first()[0] or 1
    num_buckets = -(-total_bytes // max_bytes)
    for bucket_id in range(num_buckets):
        bucket = windows.filter(
            pmod(xxhash64("item_id", "window"), lit(num_buckets)) == bucket_id
        )
        items_by_window = defaultdict(list)
        for item_id, window in bucket.collect():
            items_by_window[window] += [] if item_id is None else [item_id]
        automaton = ahocorasick.Automaton(ahocorasick.STORE_INTS)
        for window_id, window in enumerate(items_by_window):
            automaton.add_word(window, window_id)
        automaton.make_automaton()
        word_counts = np.array(
            [window.count(" ") - 1 for window in items_by_window], np.int64
        )
        yield _Matcher(automaton, word_counts, list(items_by_window.values()))


def _normalise_words(words: TokenizedTexts) -> tuple[str, np.ndarray]:
    """Return all words as one space-delimited string, and the offsets of the spaces.

    The string starts and ends with a space and has one character per byte.
    """
    data = words.data.copy()
    keep_mask = np.frombuffer(bytearray(data).translate(ALPHANUMERIC), bool)
    data[words.ends], keep_mask[words.ends] = ord(" "), True
    return " " + data[keep_mask].tobytes().decode("latin-1"), sizes_to_offsets(
        words.ends - words.starts + 1
    )


def _add_hits(
    shared: Broadcast,
    texts: pa.Array,
    earlier_items: pa.ListArray,
    earlier_spans: pa.ListArray,
) -> pa.Array:
    matcher = _Matcher(*shared.value)
    words = split_words(texts, ALPHANUMERIC, lower=True)
    normalised, spaces = _normalise_words(words)
    matches = matcher.automaton.iter(normalised) if matcher.items else ()
    last_space, window_ids = (
        np.fromiter(chain.from_iterable(matches), np.int64).reshape(-1, 2).T
    )
    ends = np.searchsorted(spaces, last_space)
    starts = ends - matcher.word_counts[window_ids]
    row_ids = words.text_of(starts)
    within_text = ends <= words.bounds[row_ids + 1]
    starts, ends, row_ids, window_ids = (
        values[within_text] for values in (starts, ends, row_ids, window_ids)
    )

    items_by_row = [set(item_ids or ()) for item_ids in earlier_items.to_pylist()]
    for row_id, window_id in set(zip(row_ids.tolist(), window_ids.tolist())):
        items_by_row[row_id].update(matcher.items[window_id])

    flat_earlier_spans, span_offsets = from_lists(earlier_spans)
    base_offsets = words.bounds[offsets_to_row_indices(span_offsets)]
    starts, ends = merge_spans(
        np.append(starts, base_offsets + field(flat_earlier_spans, "first_word")),
        np.append(ends, base_offsets + field(flat_earlier_spans, "end_word")),
    )
    span_offsets = np.searchsorted(starts, words.bounds)
    return to_struct_array(
        n_words=words.counts,
        n_hit=np.diff(sizes_to_offsets(ends - starts)[span_offsets]),
        item_ids=pa.array(map(sorted, items_by_row), pa.list_(pa.string())),
        spans=as_lists(_to_document_offsets(words, starts, ends), span_offsets),
    )


def _to_document_offsets(
    words: TokenizedTexts, starts: np.ndarray, ends: np.ndarray
) -> pa.StructArray:
    """Convert spans of flat word indices to word and character offsets within each document."""
    continuation_bytes = np.flatnonzero((words.data & 0xC0) == 0x80)

    def to_char_offsets(byte_offsets: np.ndarray) -> np.ndarray:
        return byte_offsets - np.searchsorted(continuation_bytes, byte_offsets)

    row_ids = words.text_of(starts)
    base_offsets = to_char_offsets(words.byte_bounds[row_ids])
    return to_struct_array(
        first_word=starts - words.bounds[row_ids],
        end_word=ends - words.bounds[row_ids],
        start=to_char_offsets(words.starts[starts]) - base_offsets,
        end=to_char_offsets(words.ends[ends - 1]) - base_offsets,
    )
