"""Line deduplication with a partition-based edit distance join (based on Li et al., VLDB 2011).

k edits cannot affect all of a line's k + 1 segments, so a similar line contains one unchanged at
a nearby offset. Lines are indexed by segment and length bucket, and probe the length buckets that
could contain a match. Half of the segments are anchored at the end of the line, so the i-th from
either end needs only the shifts -i to i. Candidates are verified exactly.

Short lines get one length bucket per segment width, which maximises segment length. Lines of up to
k characters have empty segments, so they are compared with all lines of similar length.

Exact duplicates are collapsed before the join; text is fetched only for lines in shared buckets.
"""

import math
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    array_join,
    array_max,
    btrim,
    ceil,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat,
    explode,
    first,
    greatest,
    inline,
    least,
    lit,
    make_valid_utf8,
    md5,
    monotonically_increasing_id,
    pmod,
    posexplode,
    sequence,
    signum,
    sort_array,
    split,
    struct,
    substring,
    transform,
    unhex,
    when,
    xxhash64,
)

from reelwise.llm.arrays import (
    as_lists,
    batched_udf,
    field,
    from_lists,
    offsets_to_row_indices,
    concat_ranges,
)
from reelwise.llm.documents import select_keyed_texts, with_texts
from reelwise.llm.edit_distance import MAX_EDITS, within_edit_distance
from reelwise.llm.staging import stage_to_parquet, workbench
from reelwise.llm.words import code_points
from reelwise.operators.joins import lookup_join, repartition_for_fanout

_LENGTH_BUCKET_WIDTH = 32
# A line longer than this counts as several when sizing strips (a bucket's hash partitions).
_LONG_LINE_THRESHOLD = 4_096
_CANDIDATES_PER_BATCH = 32
# Up to this many strips, comparing all strip pairs is cheaper than pruning a bucket iteratively.
_STRIP_COUNT_THRESHOLD = 16


def remove_repeated_lines(
    docs: DataFrame, max_edits: int = 2, min_length: int = 1, strip_lines: int = 512
) -> DataFrame:
    """Remove lines that are exact or near duplicates of an earlier line in the input.

    Lines are split on line feeds and compared after trimming spaces, tabs and carriage returns.
    Lines within ``max_edits`` edits match however short they are, so "No" duplicates "OK". To keep
    such lines, raise ``min_length``: shorter lines only match exactly. Lines are ordered by id,
    nulls first, then by position. Blank lines are always kept and never match. Buckets with more
    than ``strip_lines`` lines are split across tasks but still searched in full.

    Return ``doc_id``, ``n_lines``, ``n_removed``, ``removed_lines`` (zero-based positions) and
    ``kept_text`` for every input row. A null or empty text has no lines and is unchanged, and long
    texts and lines are not truncated. Rows with the same id and text count as one document and get
    the same result; different texts with the same id are ordered by hash. Other columns are
    ignored, and empty input gives an empty result.
    """
    duplicates = find_repeated_lines(docs, max_edits, min_length, strip_lines)
    lines = when(col("text") != "", split("text", "\n")).otherwise(array())
    annotated_docs = lookup_join(
        select_keyed_texts(docs), duplicates, "doc", "left"
    ).select(
        "doc.doc_id",
        "text",
        lines.alias("lines"),
        coalesce("numbers", array()).alias("gone"),
    )
    retained_indices = array_except(sequence(lit(0), F.size("lines") - 1), "gone")
    retained_text = array_join(
        transform(retained_indices, lambda i: col("lines")[i]), "\n"
    )
    return annotated_docs.select(
        "doc_id",
        F.size("lines").cast("long").alias("n_lines"),
        F.size("gone").cast("long").alias("n_removed"),
        col("gone").alias("removed_lines"),
        when(F.size("gone") > 0, retained_text)
        .otherwise(col("text"))
        .alias("kept_text"),
    )


def find_repeated_lines(
    docs: DataFrame, max_edits: int = 2, min_length: int = 1, strip_lines: int = 512
) -> DataFrame:
    """Return each ``doc`` that duplicates earlier lines, with the duplicates' sorted ``numbers``."""
    if not 0 <= max_edits <= MAX_EDITS or min_length < 1:
        raise ValueError(
            f"Edits must be 0 to {MAX_EDITS}, and the minimum length at least 1."
        )
    with workbench(docs.sparkSession) as persist_result:
        occurrences = stage_to_parquet(
            select_keyed_texts(docs)
            .select("doc", posexplode(split("text", "\n")).alias("number", "line"))
            .select(
                struct("doc", "number").alias("place"),
                _normalise_line("line").alias("line"),
            )
            .withColumn("length", F.length("line"))
            .select(
                "place",
                "length",
                unhex(md5("line")).alias("digest"),
                _segment_keys(max_edits, min_length).alias("keys"),
            )
        ).filter("length > 0")
        distinct_lines = stage_to_parquet(
            occurrences.groupBy("digest", "length")
            .agg(
                F.min("place").alias("first"),
                F.count("*").alias("n"),
                first("keys").alias("keys"),
            )
            .withColumn("line_id", monotonically_increasing_id())
        )
        members = stage_to_parquet(
            _bucket_members(distinct_lines, max_edits, strip_lines)
        )
        near_duplicates = _find_near_duplicate_lines(
            members, docs, max_edits, strip_lines
        ).distinct()
        near_duplicates = stage_to_parquet(
            near_duplicates.withColumn("is_variant", lit(True))
        )
        duplicates = distinct_lines.join(near_duplicates, "line_id", "left").filter(
            "n > 1 OR is_variant"
        )
        return persist_result(
            lookup_join(
                occurrences,
                duplicates.select("digest", "first", "is_variant"),
                "digest",
            )
            .filter("is_variant OR place <> first")
            .groupBy("place.doc")
            .agg(sort_array(collect_set("place.number")).alias("numbers"))
        )


def _normalise_line(line: Column | str) -> Column:
    return make_valid_utf8(btrim(line, lit(" \t\r")))


def _segment_keys(max_edits: int, min_length: int) -> Column:
    """Return a line's bucket keys: ``max_edits + 1`` index keys, then the probe-only keys."""
    length = col("length")
    n_segments = max_edits + 1
    slots = [(index, 0) for index in range(n_segments)] + [
        (index, shift)
        for index in range(n_segments)
        for shift in range(-(index // 2), index // 2 + 1)
        if shift
    ]

    def get_length_bucket(size: Column) -> Column:
        # Buckets span more than max_edits lengths, so a shorter match is at most one bucket below.
        capped = least(size, lit(_LENGTH_BUCKET_WIDTH - n_segments))
        fine = capped - capped % n_segments
        coarse = size - size % _LENGTH_BUCKET_WIDTH
        return greatest(fine, coarse, lit(min_length))

    def build_keys(bucket_min_length: Column) -> Column:
        width = (bucket_min_length / n_segments).cast("int")

        def hash_segment(index: int, shift: int) -> Column:
            depth, from_end = divmod(index, 2)
            start = length - (depth + 1) * width if from_end else depth * width
            segment = substring("line", start + shift + 1, width)
            return xxhash64(bucket_min_length, lit(index), segment)

        return array(*(hash_segment(*slot) for slot in slots))

    bucket = get_length_bucket(length)
    lower_bucket = get_length_bucket(length - max_edits)
    lower_keys = when(lower_bucket < bucket, build_keys(lower_bucket)).otherwise(
        array()
    )
    return when(length >= min_length, concat(build_keys(bucket), lower_keys))


def _bucket_members(
    distinct_lines: DataFrame, max_edits: int, strip_lines: int
) -> DataFrame:
    """Collect the line ``entries`` of each ``doc`` for buckets that contain a candidate pair."""
    entries = distinct_lines.select(
        "line_id", "length", posexplode("keys").alias("slot", "key")
    )
    entries = entries.withColumn("is_indexed", col("slot") <= max_edits)
    strip_count = _strip_count(col("length"), strip_lines)
    buckets = (
        entries.groupBy("key")
        .agg(
            F.count("*").alias("n"), F.max("is_indexed").alias("is_filled"), strip_count
        )
        .filter("n > 1 AND is_filled")
        .select("key", "strips")
    )
    entry = struct("line_id", "first.number", "key", "is_indexed", "strips")
    return (
        lookup_join(entries.select("line_id", "key", "is_indexed"), buckets, "key")
        .join(distinct_lines.select("line_id", "first"), "line_id")
        .groupBy("first.doc")
        .agg(collect_list(entry).alias("entries"))
    )


def _find_near_duplicate_lines(
    members: DataFrame, docs: DataFrame, max_edits: int, strip_lines: int
) -> DataFrame:
    """Return the ``line_id`` of each near-duplicate of an earlier line. Ids may repeat."""
    entries = (
        with_texts(members, docs)
        .select("doc", "entries", split("text", "\n").alias("lines"))
        .select("doc", "lines", inline("entries"))
        .withColumn("line", _normalise_line(col("lines")[col("number")]))
        .drop("lines")
    )
    if members.filter(array_max("entries.strips") > _STRIP_COUNT_THRESHOLD).isEmpty():
        return _search_tiles(_all_strip_pairs(entries), max_edits)
    entries = stage_to_parquet(entries)
    is_skewed = col("strips") > _STRIP_COUNT_THRESHOLD
    unskewed_matches = _search_tiles(
        _all_strip_pairs(entries.filter(~is_skewed)), max_edits
    )
    return unskewed_matches.union(
        _search_skewed_buckets(entries.filter(is_skewed), max_edits, strip_lines)
    )


def _search_skewed_buckets(
    entries: DataFrame, max_edits: int, strip_lines: int
) -> DataFrame:
    """Search skewed buckets, in linear time when most of their lines are near-duplicates.

    One match is enough to flag a line, so each strip is searched on its own and unmatched lines
    are repartitioned into new strips. This repeats while each pass at least halves them. Only the
    remaining lines are compared with the whole bucket.
    """
    matches = []
    pending = entries
    previous_count = math.inf
    count = entries.count()
    while 2 * count <= previous_count and not pending.filter("strips > 1").isEmpty():
        self_tiles = _assign_tiles(pending, _strip_id(), lit(0), side=lit(0))
        matches.append(stage_to_parquet(_search_tiles(self_tiles, max_edits)))
        unmatched = stage_to_parquet(
            pending.join(matches[-1], "line_id", "left_anti").drop("strips")
        )
        buckets = unmatched.groupBy("key").agg(
            _strip_count(F.length("line"), strip_lines)
        )
        pending = lookup_join(unmatched, stage_to_parquet(buckets), "key")
        previous_count, count = count, unmatched.count()

    def replicate_per_strip(df: DataFrame, other_df: DataFrame) -> DataFrame:
        strip_counts = other_df.select(
            "key", col("strips").alias("other_strips")
        ).distinct()
        return lookup_join(df, strip_counts, "key").withColumn(
            "other", _explode_strips("other_strips")
        )

    probes = _assign_tiles(
        replicate_per_strip(pending, entries), _strip_id(), col("other"), lit(1)
    )
    candidates = _assign_tiles(
        replicate_per_strip(entries, pending), col("other"), _strip_id(), lit(-1)
    )
    return reduce(
        DataFrame.union, matches, _search_tiles(probes.union(candidates), max_edits)
    )


def _all_strip_pairs(entries: DataFrame) -> DataFrame:
    """Replicate entries into one tile for each pair of strips in their bucket."""
    replicated = entries.select(
        "*", _strip_id().alias("own"), _explode_strips("strips").alias("other")
    )
    side = signum(col("own") - col("other")).cast("int")
    return _assign_tiles(
        replicated, least("own", "other"), greatest("own", "other"), side
    )


def _strip_count(length: Column, strip_lines: int) -> Column:
    """Return an aggregate for the number of ``strips`` needed, weighting lines by length."""
    weighted_count = F.sum(ceil(length / _LONG_LINE_THRESHOLD))
    return least(ceil(weighted_count / strip_lines), F.count("*")).alias("strips")


def _strip_id() -> Column:
    return pmod(xxhash64("line_id"), "strips")


def _explode_strips(count_column: str) -> Column:
    return explode(sequence(lit(0), col(count_column) - 1))


def _assign_tiles(
    entries: DataFrame, row: Column, column: Column, side: Column
) -> DataFrame:
    """Key entries by tile. In a tile, side 1 is compared with side -1, and side 0 with itself."""
    tile = struct("key", row.alias("row"), column.alias("column"))
    entry = struct("doc", "number", "line_id", "is_indexed", side.alias("side"), "line")
    return entries.select(tile.alias("tile"), entry.alias("entry"))


def _search_tiles(entries: DataFrame, max_edits: int) -> DataFrame:
    tiles = (
        repartition_for_fanout(entries, "tile")
        .groupBy("tile")
        .agg(sort_array(collect_list("entry")).alias("entries"))
    )
    verify = batched_udf(
        partial(_find_near_duplicates_in_tiles, max_edits), "array<long>"
    )
    return tiles.select(verify("entries").alias("found")).selectExpr(
        "explode(found) AS line_id"
    )


def _find_near_duplicates_in_tiles(max_edits: int, tiles: pa.ListArray) -> pa.ListArray:
    """Compare each line with batches of earlier lines in its tile, stopping once one matches."""
    entries, tile_offsets = from_lists(tiles)
    characters, offsets = code_points(entries.field("line").to_pylist())
    lengths = np.diff(offsets)
    parities = _bigram_parities(characters, offsets)
    ids, side, is_indexed = (
        field(entries, name) for name in ("line_id", "side", "is_indexed")
    )
    next_candidate = tile_offsets[offsets_to_row_indices(tile_offsets)]
    is_duplicate = np.zeros(len(entries), bool)
    pending = np.arange(len(entries))
    while len(
        pending := pending[(next_candidate[pending] < pending) & ~is_duplicate[pending]]
    ):
        batch_sizes = np.minimum(
            pending - next_candidate[pending], _CANDIDATES_PER_BATCH
        )
        a = concat_ranges(next_candidate[pending], batch_sizes)
        b = np.repeat(pending, batch_sizes)
        next_candidate[pending] += batch_sizes
        is_candidate = (
            (ids[a] != ids[b]) & (side[a] == -side[b]) & (is_indexed[a] | is_indexed[b])
        )
        is_candidate &= np.abs(lengths[a] - lengths[b]) <= max_edits
        a, b = a[is_candidate], b[is_candidate]
        passes_parity = (
            np.bitwise_count(parities[a] ^ parities[b]).sum(axis=1) <= 4 * max_edits
        )
        a, b = a[passes_parity], b[passes_parity]
        is_duplicate[b[within_edit_distance(characters, offsets, a, b, max_edits)]] = (
            True
        )
    duplicate_indices = np.flatnonzero(is_duplicate)
    return as_lists(
        ids[duplicate_indices], np.searchsorted(duplicate_indices, tile_offsets)
    )


def _bigram_parities(characters: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return each line's 256-bit hashed bigram parity signature. An edit flips up to four bits."""
    previous = np.roll(characters, 1)
    previous[offsets[:-1]] = 0
    bins = (offsets_to_row_indices(offsets) << 8) | ((previous * 37 + characters) & 255)
    parities = (
        np.bincount(bins, minlength=256 * (len(offsets) - 1)).astype(np.uint8) & 1
    )
    return np.packbits(parities).view(np.uint64).reshape(-1, 4)
