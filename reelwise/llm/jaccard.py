"""An exact Jaccard self-join on word n-grams by vertical partitioning (Rong et al., ICDE 2017).

1. Deduplicate identical sets into one node, and cheaply filter out nodes that cannot match.
2. Sort the remaining n-grams globally, rarest first, and split that order into fragments.
3. Group equivalent nodes, which differ only in unique n-grams, and join one representative of each.
4. Group nodes into bounded blocks. Two blocks form a tile if their prefixes share an n-gram.
5. Count partial overlaps independently for each fragment of a tile, then sum them per pair.

Boilerplate sorts late, so it contributes to overlaps without generating candidate pairs. None of
the filters cause false negatives. N-grams are compared by 64-bit hashes.
"""

import hashlib
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    count,
    explode,
    first,
    floor,
    inline,
    lit,
    log,
    monotonically_increasing_id,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
)

from reelwise.llm import jaccard_tiles
from reelwise.llm.arrays import (
    as_lists,
    to_struct_array,
    batched_udf,
    sizes_to_offsets,
    field,
    from_lists,
    offsets_to_row_indices,
    concat_ranges,
)
from reelwise.llm.documents import select_keyed_texts, select_documents, with_texts
from reelwise.llm.links import (
    LINK_SUMMARY_SCHEMA,
    link_counts,
    find_roots,
    summarise_links,
    with_components,
)
from reelwise.llm.staging import stage_to_parquet, workbench
from reelwise.llm.words import (
    hash_ngrams,
    sorted_unique_per_row,
    split_words,
    hash_words,
)
from reelwise.operators.joins import lookup_join

# A new fragment starts each time a shingle's document frequency grows by this factor.
_FRAGMENT_GROWTH = 8.0
_COLUMNS_PER_BATCH = 8_192


def jaccard_join(
    docs: DataFrame,
    shingle_size: int = 5,
    percent: int = 80,
    block_nodes: int = 256,
    count_links: bool = True,
) -> DataFrame:
    """Link documents whose shingle sets have a Jaccard similarity of at least ``percent``.

    Text is split on ASCII whitespace, and A-Z is lowercased. A text with fewer than
    ``shingle_size`` words has one shingle. Returns one row per input row, with:

    - ``doc_id``, its key ``doc`` and ``n_shingles``;
    - ``component_id``, the smallest id in the row's connected component;
    - ``n_links``, the number of other rows linked directly, if ``count_links`` is set. Disabling it
      gives the same components but avoids pairwise comparison of large near-duplicate groups;
    - ``kept``, true for the document with the smallest key in each component.

    A null, empty or blank text has no shingles and no links, and is kept. Long texts are not
    truncated, and the threshold is inclusive. Duplicate rows are linked copies. Rows with a null
    or duplicate id are compared by their own text; ``component_id`` is null only if the component
    has no id. Other columns are ignored, and empty input gives an empty result.
    """
    if shingle_size < 1 or block_nodes < 1 or not 0 < percent <= 100:
        raise ValueError("Sizes must be at least 1, and the percentage from 1 to 100.")
    with workbench(docs.sparkSession) as materialise:
        sketches = stage_to_parquet(_compute_sketches(docs, shingle_size, percent))
        nodes = stage_to_parquet(_flag_candidate_nodes(sketches))
        candidates = nodes.filter("is_suspect").select("doc", "node", "size", "copies")
        sorted_sets = stage_to_parquet(
            _sort_shingles_by_frequency(with_texts(candidates, docs), shingle_size)
        )
        summaries = _compute_link_summaries(
            sorted_sets, percent, block_nodes, count_links
        )
        components = with_components(nodes, summaries, "doc_id", "doc").drop(
            "doc", "doc_id", "size"
        )
        result = lookup_join(
            sketches.select("doc", "size", "digest"), components, "digest", "left"
        ).select(
            "doc.doc_id",
            col("size").alias("n_shingles"),
            coalesce("least_doc_id", "doc.doc_id").alias("component_id"),
            coalesce("n_links", lit(0)).alias("n_links"),
            (col("doc") == coalesce("least_doc", "doc")).alias("kept"),
            "doc",
        )
        return materialise(result if count_links else result.drop("n_links"))


def drop_near_duplicates(
    docs: DataFrame, shingle_size: int = 5, percent: int = 80
) -> DataFrame:
    """Keep one row per `jaccard_join` component, with all its columns unchanged."""
    components = jaccard_join(docs, shingle_size, percent, count_links=False)
    return select_documents(docs, components.filter("kept"))


def _compute_sketches(docs: DataFrame, shingle_size: int, percent: int) -> DataFrame:
    """Compute the ``size``, ``digest`` and hash-ordered prefix (``head``) of each shingle set.

    A set has at most ``size - min_overlap`` shingles that a matching set lacks. If both prefixes
    exceed that length by some margin, they must share at least as many shingles as the smaller
    margin. This lower bound is stored as ``quorum``.
    """

    def min_overlap(sizes: np.ndarray) -> np.ndarray:
        return -(-sizes * percent // 100)

    def prefix_margin(sizes: np.ndarray) -> np.ndarray:
        return -(-min_overlap(sizes) // 10)

    def sketch_batch(texts: pa.Array) -> pa.Array:
        shingles, offsets = _shingle_sets(texts, shingle_size)
        sizes = np.diff(offsets)
        prefix_sizes = sizes - min_overlap(sizes) + prefix_margin(sizes)
        sets = np.split(shingles, offsets[1:-1])
        return to_struct_array(
            size=sizes,
            digest=pa.array(
                hashlib.blake2b(shingle_set, digest_size=16).digest()
                for shingle_set in sets
            ),
            head=as_lists(
                shingles[concat_ranges(offsets[:-1], prefix_sizes)],
                sizes_to_offsets(prefix_sizes),
            ),
            head_size=prefix_sizes,
            quorum=prefix_margin(min_overlap(sizes)),
        )

    schema = "size long, digest binary, head array<long>, head_size long, quorum long"
    sketches = select_keyed_texts(docs).select(
        "doc", batched_udf(sketch_batch, schema)("text").alias("sketch")
    )
    return sketches.select(
        "doc", "sketch.*", monotonically_increasing_id().alias("row")
    )


def _flag_candidate_nodes(rows: DataFrame) -> DataFrame:
    """Return one node per distinct set, flagging join candidates in ``is_suspect``.

    A node is a candidate if at least ``quorum`` of its prefix shingles occur in other prefixes.
    """
    singleton_counts = (
        rows.select("row", explode("head").alias("shingle"))
        .groupBy("shingle")
        .agg(F.min("row").alias("row"), count("*").alias("holders"))
        .filter("holders = 1")
        .groupBy("row")
        .agg(count("*").alias("private"))
    )
    shared_count = col("head_size") - coalesce("private", lit(0))
    return (
        rows.filter("size > 0")
        .join(singleton_counts, "row", "left")
        .groupBy("digest", "size")
        .agg(
            F.min("row").alias("node"),
            F.min("doc").alias("doc"),
            F.min("doc.doc_id").alias("doc_id"),
            count("*").alias("copies"),
            F.max(shared_count >= col("quorum")).alias("is_suspect"),
        )
    )


def _sort_shingles_by_frequency(candidates: DataFrame, shingle_size: int) -> DataFrame:
    """Return each node's ``shared`` shingles, rarest first.

    Shingles that occur in only one node are dropped, since they cannot contribute to an overlap.
    """
    shingle_udf = batched_udf(
        lambda texts: as_lists(*_shingle_sets(texts, shingle_size)), "array<long>"
    )
    sets = stage_to_parquet(
        candidates.select(
            "node", "size", "copies", shingle_udf("text").alias("shingles")
        )
    )
    postings = sets.select("node", explode("shingles").alias("shingle"))
    frequencies = (
        postings.groupBy("shingle")
        .agg(count("*").alias("holders"))
        .filter("holders > 1")
    )
    return (
        lookup_join(postings, frequencies, "shingle")
        .groupBy("node")
        .agg(sort_array(collect_list(struct("holders", "shingle"))).alias("shared"))
        .join(sets.drop("shingles"), "node")
    )


def _find_equivalent_nodes(sorted_sets: DataFrame, percent: int) -> DataFrame:
    """Find nodes with the same size and shared shingles, such as documents from one template.

    Equivalent nodes have the same overlap with any other node, so one representative (``leader``)
    can stand in for ``all_copies``. Any two of them intersect in exactly the shared shingles, so
    either all pairs in a group are linked or none are (``are_linked``).
    """
    overlap = F.size("shared").cast("long")
    are_linked = (100 * overlap >= percent * (2 * col("size") - overlap)).alias(
        "are_linked"
    )
    hash_cols = (
        xxhash64(lit(half), "shared.shingle").alias(half) for half in ("high", "low")
    )
    group_key = struct("size", *hash_cols).alias("kind")
    nodes = stage_to_parquet(
        sorted_sets.select("node", "copies", group_key, are_linked)
    )
    groups = nodes.groupBy("kind").agg(
        F.min("node").alias("leader"),
        F.sum("copies").alias("all_copies"),
        count("*").alias("n"),
    )
    return lookup_join(nodes, groups.filter("n > 1"), "kind").drop("kind", "n")


def _summarise_equivalent_links(
    equivalent_nodes: DataFrame, summaries: DataFrame
) -> DataFrame:
    """Summarise the links among equivalent nodes and those inherited from their representative."""
    external_counts = link_counts(summaries).toDF("leader", "outside")
    internal_links = when(
        col("are_linked"), col("all_copies") - col("copies")
    ).otherwise(0)
    inherited_links = when(col("node") != col("leader"), col("outside")).otherwise(0)
    return (
        lookup_join(equivalent_nodes, external_counts, "leader", "left")
        .fillna(0, "outside")
        .select(
            "node",
            col("leader").alias("root"),
            (internal_links + inherited_links).alias("links"),
        )
        .filter("links > 0")
    )


def _build_prefixes(
    sorted_sets: DataFrame, equivalent_nodes: DataFrame, percent: int
) -> DataFrame:
    """Return the nodes to join, with the number of ``copies`` they represent and their ``prefix``.

    Prefix filtering: linked sets must share a shingle among their first ``size - min_overlap + 1``.
    """
    min_overlap = f"ceil(size * {percent} / 100)"
    prefix_expr = f"slice(shared.shingle, 1, greatest(size(shared) - {min_overlap} + 1, 0)) AS prefix"
    nodes = sorted_sets.selectExpr("node", "size", "copies", prefix_expr)
    return (
        nodes.join(
            equivalent_nodes.select("node", "leader", "all_copies"), "node", "left"
        )
        .filter("leader IS NULL OR leader = node")
        .select(
            "node", "size", coalesce("all_copies", "copies").alias("copies"), "prefix"
        )
    )


def _compute_link_summaries(
    sorted_sets: DataFrame, percent: int, block_nodes: int, count_links: bool
) -> DataFrame:
    """Summarise the links between nodes as `LINK_SUMMARY_SCHEMA` rows.

    If ``count_links`` is false, find only enough links to produce the same components. One block of
    each skewed bucket is first compared with the others. Nodes connected by this probe are not
    compared with each other again, but are still compared with all other nodes.
    """

    def find_tile_links(tiles: DataFrame, blocked_df: DataFrame) -> DataFrame:
        overlaps = _partial_overlaps(
            tiles, stage_to_parquet(_partition_into_segments(sorted_sets, blocked_df))
        )
        return stage_to_parquet(_aggregate_overlaps_to_links(overlaps, percent))

    equivalent_nodes = stage_to_parquet(_find_equivalent_nodes(sorted_sets, percent))
    bucketed_df = stage_to_parquet(
        jaccard_tiles.assign_home_buckets(
            _build_prefixes(sorted_sets, equivalent_nodes, percent)
        )
    )
    blocked_df = stage_to_parquet(jaccard_tiles.assign_blocks(bucketed_df, block_nodes))
    summaries = []
    if not count_links and jaccard_tiles.has_skewed_bucket(blocked_df):
        probe_tiles = stage_to_parquet(
            jaccard_tiles.probe_tiles(jaccard_tiles.candidate_bucket_pairs(blocked_df))
        )
        probed_df = lookup_join(
            blocked_df,
            probe_tiles.select("block_a.home").distinct(),
            "home",
            "left_semi",
        )
        summaries.append(find_tile_links(probe_tiles, probed_df))
        bucketed_df = jaccard_tiles.assign_component_buckets(
            bucketed_df, find_roots(summaries[0]), block_nodes
        )
        blocked_df = stage_to_parquet(
            jaccard_tiles.assign_blocks(stage_to_parquet(bucketed_df), block_nodes)
        )
    summaries.append(
        find_tile_links(
            jaccard_tiles.all_tiles(jaccard_tiles.candidate_bucket_pairs(blocked_df)),
            blocked_df,
        )
    )
    representative_links = reduce(DataFrame.union, summaries)
    return representative_links.union(
        stage_to_parquet(
            _summarise_equivalent_links(equivalent_nodes, representative_links)
        )
    )


def _partition_into_segments(
    sorted_sets: DataFrame, blocked_df: DataFrame
) -> DataFrame:
    """Partition sets vertically: one row per block and fragment, with each member's shingles."""
    tagged_shingles = transform(
        "shared",
        lambda entry: struct(
            floor(log(_FRAGMENT_GROWTH, entry.holders)).alias("fragment"),
            entry.shingle.alias("shingle"),
        ),
    )
    members = blocked_df.select(
        "node", "copies", struct("home", "strip").alias("block")
    )
    blocks = (
        members.join(sorted_sets.drop("copies"), "node")
        .groupBy("block")
        .agg(
            collect_list(
                struct("node", "size", "copies", tagged_shingles.alias("cut"))
            ).alias("sets")
        )
    )
    return blocks.selectExpr(
        "*",
        "explode(array_distinct(flatten(transform(sets, s -> s.cut.fragment)))) AS fragment",
    ).selectExpr(
        "block",
        "fragment",
        "transform(sets, s -> struct(s.node, s.size, s.copies)) AS members",
        "transform(sets, s -> filter(s.cut, x -> x.fragment = fragment).shingle) AS segments",
    )


def _partial_overlaps(tiles: DataFrame, segments: DataFrame) -> DataFrame:
    """Compute the matrix of pairwise shingle overlap counts for each tile and fragment."""
    left_df, right_df = (
        segments.toDF(
            f"block_{side}", "fragment", f"members_{side}", f"segments_{side}"
        )
        for side in "ab"
    )
    segment_pairs = lookup_join(
        lookup_join(tiles, left_df, "block_a"), right_df, ["block_b", "fragment"]
    )
    overlap_udf = batched_udf(_count_overlaps, "array<int>", max_rows=64)
    return segment_pairs.withColumn("partial", overlap_udf("segments_a", "segments_b"))


def _aggregate_overlaps_to_links(overlaps: DataFrame, percent: int) -> DataFrame:
    tiles = overlaps.groupBy("block_a", "block_b").agg(
        first("members_a").alias("members_a"),
        first("members_b").alias("members_b"),
        collect_list("partial").alias("partials"),
    )
    summarise_udf = batched_udf(
        partial(_summarise_tile_links, percent), f"array<struct<{LINK_SUMMARY_SCHEMA}>>"
    )
    summaries = tiles.select(
        summarise_udf("members_a", "members_b", "partials").alias("found")
    )
    return summaries.select(inline("found"))


def _shingle_sets(texts: pa.Array, shingle_size: int) -> tuple[np.ndarray, np.ndarray]:
    words = split_words(texts, lower=True)
    word_counts = words.counts
    # Zero-pad short texts to the length of one full shingle.
    padded_offsets = sizes_to_offsets(np.maximum(word_counts, shingle_size))
    padded_hashes = np.zeros(padded_offsets[-1], np.uint64)
    padded_hashes[concat_ranges(padded_offsets[:-1], word_counts)] = hash_words(words)
    sizes = np.where(word_counts > 0, np.diff(padded_offsets) - shingle_size + 1, 0)
    shingles = hash_ngrams(padded_hashes, shingle_size)[
        concat_ranges(padded_offsets[:-1], sizes)
    ]
    return sorted_unique_per_row(shingles.view(np.int64), sizes_to_offsets(sizes))


def _count_overlaps(segments_a: pa.ListArray, segments_b: pa.ListArray) -> pa.ListArray:
    matrices = [
        _overlap_matrix(a.values, b.values).ravel()
        for a, b in zip(segments_a, segments_b)
    ]
    return as_lists(
        np.concatenate(matrices), sizes_to_offsets([len(matrix) for matrix in matrices])
    )


def _overlap_matrix(sets_a: pa.ListArray, sets_b: pa.ListArray) -> np.ndarray:
    """Compute intersection sizes by multiplying two incidence matrices over the common shingles."""
    sides = [
        (values.to_numpy(), offsets_to_row_indices(offsets), len(offsets) - 1)
        for values, offsets in map(from_lists, (sets_a, sets_b))
    ]
    common_shingles = np.intersect1d(sides[0][0], sides[1][0])
    overlaps = np.zeros((len(sets_a), len(sets_b)), np.int32)
    for start in range(0, len(common_shingles), _COLUMNS_PER_BATCH):
        columns = common_shingles[start : start + _COLUMNS_PER_BATCH]
        left, right = (_incidence_matrix(columns, *side) for side in sides)
        overlaps += (left @ right.T).astype(np.int32)
    return overlaps


def _incidence_matrix(
    columns: np.ndarray, values: np.ndarray, rows: np.ndarray, size: int
) -> np.ndarray:
    column_idx = np.minimum(np.searchsorted(columns, values), len(columns) - 1)
    is_present = columns[column_idx] == values
    matrix = np.zeros((size, len(columns)), np.float32)
    matrix[rows[is_present], column_idx[is_present]] = 1
    return matrix


def _summarise_tile_links(
    percent: int,
    members_a: pa.ListArray,
    members_b: pa.ListArray,
    partials: pa.ListArray,
) -> pa.ListArray:
    summaries = []
    for block_a, block_b, tile_partials in zip(members_a, members_b, partials):
        members = pa.concat_arrays([block_a.values, block_b.values])
        nodes, sizes, copies = (
            field(members, name) for name in ("node", "size", "copies")
        )
        split = len(block_a)
        overlap = (
            tile_partials.values.flatten()
            .to_numpy()
            .reshape(len(tile_partials), split, -1)
            .sum(axis=0)
        )
        is_link = 100 * overlap >= percent * (
            sizes[:split, None] + sizes[split:] - overlap
        )
        is_same_block = nodes[0] == nodes[split]
        a, b = np.nonzero(np.triu(is_link, 1) if is_same_block else is_link)
        summaries.append(
            summarise_links(nodes, copies, a, b if is_same_block else b + split)
        )
    return as_lists(
        pa.concat_arrays(summaries),
        sizes_to_offsets([len(summary) for summary in summaries]),
    )
