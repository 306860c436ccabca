"""Substring deduplication using seed-and-extend matching.

Winnowing (Schleimer et al., SIGMOD 2003) selects one anchor n-gram per sliding window of words,
based only on the window's content, so identical windows share an anchor. Each occurrence of an
anchor is joined to the first occurrence (the pivot), and this seed match is extended word by word
in both directions. A passage with n occurrences therefore needs n comparisons, and no single task
has to collect them.

Two occurrences may match each other where both differ from the pivot. Windows left unresolved by
the extension are therefore matched against each other by anchor and 64-bit window hash.
"""

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrays_zip,
    col,
    collect_list,
    collect_set,
    count,
    explode,
    floor,
    inline,
    isnull,
    struct,
    when,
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
    concat_ranges,
    run_start_mask,
)
from reelwise.llm.documents import select_keyed_texts, with_texts
from reelwise.llm.staging import stage_to_parquet, workbench
from reelwise.llm.words import (
    TokenizedTexts,
    to_string_array,
    hash_ngrams,
    split_words,
    hash_words,
)
from reelwise.operators.joins import lookup_join

# Seeds with the same alignment share an excerpt if their pivots are in the same page of this size.
_WORDS_PER_PAGE = 512

_SPANS_SCHEMA = "array<struct<start long, end long>>"


def remove_repeated_substrings(
    docs: DataFrame, min_words: int = 35, anchor_words: int = 12
) -> DataFrame:
    """Remove all occurrences of repeated passages of at least ``min_words`` words.

    Words are split on ASCII whitespace and compared without normalisation. Occurrences may be in
    the same document and may overlap. ``anchor_words`` affects performance only.

    For each input row, returns ``doc_id``, ``n_words``, ``n_removed``, the removed ``spans`` as
    zero-based, half-open word ranges, and ``kept_text``: the text without the removed words and
    their trailing whitespace.

    Null texts have zero words and stay null. Texts shorter than ``min_words`` are unchanged, and
    long texts are not truncated. Rows with the same id and text count as one document rather than
    as repeats, and share its result. Rows with a null or non-unique id are evaluated on their own
    text. Other columns are ignored, and empty input returns an empty result.
    """
    remove_udf = batched_udf(
        _remove_spans,
        f"n_words long, n_removed long, spans {_SPANS_SCHEMA}, kept_text string",
    )
    with_spans = lookup_join(
        select_keyed_texts(docs),
        find_repeated_substrings(docs, min_words, anchor_words),
        "doc",
        "left",
    )
    cleaned = with_spans.select(
        "doc.doc_id", isnull("text").alias("is_null"), remove_udf("text", "spans")
    )
    return (
        cleaned.toDF("doc_id", "is_null", "cut")
        .select("doc_id", "is_null", "cut.*")
        .withColumn("kept_text", when(~col("is_null"), col("kept_text")))
        .drop("is_null")
    )


def find_repeated_substrings(
    docs: DataFrame, min_words: int = 35, anchor_words: int = 12
) -> DataFrame:
    """Return ``spans`` covering exactly the repeated passages of each ``doc`` that has any.

    Spans may overlap.
    """
    if min(min_words, anchor_words) < 1:
        raise ValueError("Passages and anchors need at least one word.")
    ngram_sizes = min_words, min(anchor_words, min_words)
    with workbench(docs.sparkSession) as stage_result:
        anchors_udf = batched_udf(
            partial(_extract_anchors, *ngram_sizes),
            f"anchors array<struct<anchor long, position long>>, echoes {_SPANS_SCHEMA}",
        )
        fingerprints = stage_to_parquet(
            select_keyed_texts(docs).select("doc", anchors_udf("text").alias("found"))
        )
        anchors = fingerprints.select("doc", inline("found.anchors"))
        candidates = stage_to_parquet(_find_candidate_spans(anchors, *ngram_sizes))
        extend_udf = batched_udf(
            partial(_extend_seeds, *ngram_sizes),
            f"matches {_SPANS_SCHEMA}, open array<struct<anchor long, words long, start long>>",
        )
        extension_col = extend_udf(
            "own_text", "pivot_text", "start", "shift", "seeds"
        ).alias("found")
        comparisons = _with_excerpts(candidates, docs).select(
            "doc", "pivot", "shift", extension_col
        )
        extensions = stage_to_parquet(
            comparisons.select("doc", "pivot", "shift", "found.*")
        )

        pivot_matches = extensions.select(
            "doc", "pivot", "shift", inline("matches")
        ).selectExpr(
            "stack(2, doc, start, end, pivot, start - shift, end - shift) AS (doc, start, end)"
        )
        unresolved_windows = extensions.select("doc", inline("open"))
        duplicate_keys = (
            unresolved_windows.groupBy("anchor", "words").count().filter("count > 1")
        )
        hash_matches = lookup_join(
            unresolved_windows, duplicate_keys, ["anchor", "words"], "left_semi"
        )
        spans = pivot_matches.union(
            hash_matches.select("doc", "start", col("start") + min_words)
        )
        spans = spans.union(fingerprints.select("doc", inline("found.echoes")))
        # Keep at most one span per start position, no matter how many documents match this one.
        longest_spans = spans.groupBy("doc", "start").agg(F.max("end").alias("end"))
        return stage_result(
            longest_spans.groupBy("doc").agg(
                collect_list(struct("start", "end")).alias("spans")
            )
        )


def _find_candidate_spans(
    anchors: DataFrame, min_words: int, anchor_words: int
) -> DataFrame:
    """Find ``start:end`` spans of a ``pivot`` that may match a ``doc`` at word offset ``shift``."""
    occurrence = struct("doc", "position")
    pivots = anchors.groupBy("anchor").agg(
        F.min(occurrence).alias("first"), count("*").alias("n")
    )
    seeds = lookup_join(anchors, pivots.filter("n > 1"), "anchor").filter(
        occurrence != col("first")
    )
    pivot_position = col("first.position")
    return seeds.groupBy(
        "doc",
        col("first.doc").alias("pivot"),
        (col("position") - pivot_position).alias("shift"),
        floor(pivot_position / _WORDS_PER_PAGE).alias("page"),
    ).agg(
        (F.min(pivot_position) + anchor_words - min_words).alias("start"),
        (F.max(pivot_position) + min_words).alias("end"),
        collect_set(struct("position", (col("n") > 2).alias("has_rivals"))).alias(
            "seeds"
        ),
    )


def _with_excerpts(candidates: DataFrame, docs: DataFrame) -> DataFrame:
    """Add the ``own_text`` and ``pivot_text`` excerpts to each candidate span.

    Each distinct excerpt is extracted once, in the task that holds its source text.
    """
    keyed_candidates = candidates.selectExpr(
        "*",
        "struct(doc, start + shift AS start, end + shift AS end, true AS is_own) AS own_part",
        "struct(pivot AS doc, start, end, false AS is_own) AS pivot_part",
    )
    parts = keyed_candidates.select(
        explode(array("own_part", "pivot_part")).alias("part")
    ).distinct()
    parts_by_doc = parts.groupBy("part.doc").agg(collect_list("part").alias("part"))
    excerpts_col = batched_udf(_extract_excerpts, "array<string>")(
        "text", "part"
    ).alias("text")
    excerpts_by_doc = with_texts(parts_by_doc, docs).select("part", excerpts_col)
    excerpts = stage_to_parquet(
        excerpts_by_doc.select(inline(arrays_zip("part", "text")))
    )
    own_excerpts = excerpts.filter("part.is_own").toDF("own_part", "own_text")
    pivot_excerpts = excerpts.filter("NOT part.is_own").toDF("pivot_part", "pivot_text")
    return lookup_join(
        keyed_candidates.join(own_excerpts, "own_part"), pivot_excerpts, "pivot_part"
    )


def _winnow(
    words: TokenizedTexts, ngram_hashes: np.ndarray, min_words: int, anchor_words: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the start indices of each window and its anchor, the leftmost minimum-hash n-gram."""
    window_starts = concat_ranges(
        words.bounds[:-1], np.maximum(words.counts - min_words + 1, 0)
    )
    rolling_min = (ngram_hashes >> 32 << 32) | np.arange(
        len(ngram_hashes), dtype=np.uint64
    )
    width = 1
    ngrams_per_window = min_words - anchor_words + 1
    while width < ngrams_per_window:
        step = min(width, ngrams_per_window - width)
        rolling_min = np.minimum(rolling_min[:-step], rolling_min[step:])
        width += step
    return window_starts, (rolling_min[window_starts] & 0xFFFFFFFF).astype(np.int64)


def _extract_anchors(min_words: int, anchor_words: int, texts: pa.Array) -> pa.Array:
    """Extract each text's anchors and the spans of windows repeated within it (``echoes``).

    Only the first occurrence of a repeated window needs an anchor, which prevents periodic text
    from producing a seed at every word.
    """
    words = split_words(texts)
    word_hashes = hash_words(words)
    ngram_hashes = hash_ngrams(word_hashes, anchor_words)
    window_starts, anchor_starts = _winnow(words, ngram_hashes, min_words, anchor_words)
    keys = (
        hash_ngrams(word_hashes, min_words).view(np.int64)[window_starts]
        + offsets_to_row_indices(words.bounds)[window_starts]
    )
    order = np.argsort(keys)
    is_run_start = run_start_mask(keys[order])
    duplicate_starts = window_starts[order[~(is_run_start & np.roll(is_run_start, -1))]]
    span_starts, span_ends = merge_spans(duplicate_starts, duplicate_starts + min_words)
    text_offsets = words.bounds[words.text_of(span_starts)]
    self_matches = to_struct_array(
        start=span_starts - text_offsets, end=span_ends - text_offsets
    )

    is_first = np.zeros(len(window_starts), bool)
    is_first[np.minimum.reduceat(order, np.flatnonzero(is_run_start))] = True
    anchor_starts = anchor_starts[is_first][run_start_mask(anchor_starts[is_first])]
    positions = anchor_starts - words.bounds[words.text_of(anchor_starts)]
    anchors = to_struct_array(
        anchor=ngram_hashes[anchor_starts].view(np.int64), position=positions
    )
    return to_struct_array(
        anchors=as_lists(anchors, np.searchsorted(anchor_starts, words.bounds)),
        echoes=as_lists(self_matches, np.searchsorted(span_starts, words.bounds)),
    )


def _extract_excerpts(texts: pa.Array, parts: pa.ListArray) -> pa.Array:
    words = split_words(texts)
    parts, part_offsets = from_lists(parts)
    text_idx = offsets_to_row_indices(part_offsets)
    first_word = words.bounds[text_idx] + np.maximum(field(parts, "start"), 0)
    last_word = (
        words.bounds[text_idx]
        + np.minimum(field(parts, "end"), words.counts[text_idx])
        - 1
    )
    starts = words.starts[first_word]
    ends = words.ends[last_word]
    data = np.concatenate([words.data[start:end] for start, end in zip(starts, ends)])
    return as_lists(
        to_string_array(data, sizes_to_offsets(ends - starts)), part_offsets
    )


def _extend_seeds(
    min_words: int,
    anchor_words: int,
    own_texts: pa.Array,
    pivot_texts: pa.Array,
    starts: pa.Array,
    shifts: pa.Array,
    seeds: pa.ListArray,
) -> pa.Array:
    """Extend seeds into matches of at least ``min_words`` words.

    Also returns the seeds' unresolved (``open``) windows, which may match a non-pivot occurrence.
    """
    own_words = split_words(own_texts)
    pivot_words = split_words(pivot_texts)
    word_hashes = hash_words(own_words)
    start = starts.to_numpy()
    shift = shifts.to_numpy()
    # Adding a base offset maps a position in the seed's document to a flattened word index.
    own_base = own_words.bounds[:-1] - np.maximum(start + shift, 0)
    pivot_base = pivot_words.bounds[:-1] - np.maximum(start, 0) - shift
    low = np.maximum(
        own_words.bounds[:-1] - own_base, pivot_words.bounds[:-1] - pivot_base
    )
    high = np.minimum(
        own_words.bounds[1:] - own_base, pivot_words.bounds[1:] - pivot_base
    )
    aligned_idx = concat_ranges(own_base + low, high - low)
    is_mismatch = np.ones(len(word_hashes), bool)
    is_mismatch[aligned_idx] = (
        word_hashes[aligned_idx]
        != hash_words(pivot_words)[concat_ranges(pivot_base + low, high - low)]
    )
    mismatches = np.concatenate(([-1], np.flatnonzero(is_mismatch), [len(word_hashes)]))

    seeds, seed_offsets = from_lists(seeds)
    row_idx = offsets_to_row_indices(seed_offsets)
    seed_starts = own_base[row_idx] + field(seeds, "position")
    next_mismatch = np.searchsorted(mismatches, seed_starts)
    left = np.maximum(mismatches[next_mismatch - 1] + 1, own_words.bounds[row_idx])
    right = np.minimum(mismatches[next_mismatch], own_words.bounds[row_idx + 1])
    meets_min_length = right - left >= min_words
    span_starts, span_ends = merge_spans(
        left[meets_min_length], right[meets_min_length]
    )
    span_base = own_base[own_words.text_of(span_starts)]
    matches = to_struct_array(start=span_starts - span_base, end=span_ends - span_base)

    has_other_hits = field(seeds, "has_rivals")
    resolved_starts = np.zeros(len(word_hashes), np.int64)
    resolved_ends = np.full(len(word_hashes), len(word_hashes))
    (
        resolved_starts[seed_starts[has_other_hits]],
        resolved_ends[seed_starts[has_other_hits]],
    ) = (left[has_other_hits], right[has_other_hits])
    ngram_hashes = hash_ngrams(word_hashes, anchor_words)
    window_starts, anchor_starts = _winnow(
        own_words, ngram_hashes, min_words, anchor_words
    )
    is_unresolved = (window_starts < resolved_starts[anchor_starts]) | (
        window_starts + min_words > resolved_ends[anchor_starts]
    )
    window_starts = window_starts[is_unresolved]
    anchor_starts = anchor_starts[is_unresolved]
    unresolved_windows = to_struct_array(
        anchor=ngram_hashes[anchor_starts].view(np.int64),
        words=hash_ngrams(word_hashes, min_words)[window_starts].view(np.int64),
        start=window_starts - own_base[own_words.text_of(window_starts)],
    )
    return to_struct_array(
        matches=as_lists(matches, np.searchsorted(span_starts, own_words.bounds)),
        open=as_lists(
            unresolved_windows, np.searchsorted(window_starts, own_words.bounds)
        ),
    )


def _remove_spans(texts: pa.Array, spans: pa.ListArray) -> pa.Array:
    words = split_words(texts)
    spans, span_offsets = from_lists(spans)
    text_offsets = words.bounds[offsets_to_row_indices(span_offsets)]
    span_starts, span_ends = merge_spans(
        text_offsets + field(spans, "start"), text_offsets + field(spans, "end")
    )
    text_idx = words.text_of(span_starts)
    span_offsets = np.searchsorted(span_starts, words.bounds)

    separator_idx = words.byte_bounds[1:] - 1
    byte_ends = np.minimum(
        np.append(words.starts, len(words.data))[span_ends], separator_idx[text_idx]
    )
    bytes_removed = byte_ends - words.starts[span_starts]
    keep_mask = np.ones(len(words.data), bool)
    keep_mask[separator_idx] = keep_mask[
        concat_ranges(words.starts[span_starts], bytes_removed)
    ] = False
    output_offsets = (
        words.byte_bounds
        - np.arange(len(texts) + 1)
        - sizes_to_offsets(bytes_removed)[span_offsets]
    )
    text_offsets = words.bounds[text_idx]
    return to_struct_array(
        n_words=words.counts,
        n_removed=np.diff(sizes_to_offsets(span_ends - span_starts)[span_offsets]),
        spans=as_lists(
            to_struct_array(
                start=span_starts - text_offsets, end=span_ends - text_offsets
            ),
            span_offsets,
        ),
        kept_text=to_string_array(words.data[keep_mask], output_offsets),
    )
