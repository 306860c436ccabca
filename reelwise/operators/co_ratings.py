"""Generate co-ratings (two movies rated by the same user) for item-to-item metrics.

A history of n movies yields n(n-1)/2 pairs, so this module offers ways to generate only those
that a job needs. Each takes cells (one row per user and movie) and returns one row per user and
movie pair, ``movie_a`` and ``movie_b``, with the other columns suffixed ``_a`` and ``_b``.
Cells are read several times, so they should be materialized. Callers aggregate the rows with
`aggregate_by_pair` in the stage that produces them. User histories are never truncated.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import cached_property, reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    desc,
    inline,
    isnotnull,
    struct,
    when,
)

from reelwise.operators import matrix, partners
from reelwise.operators.joins import lookup_join
from reelwise.operators.ranking import top_k
from reelwise.operators.tiling import tiled_join
from reelwise.sources.workspace import materialize

PAIR_KEYS = ["movie_a", "movie_b"]

# Maximum number of movie ids to inline in a filter for predicate pushdown.
MAX_PUSHDOWN_MOVIES = 1_024

# Up to this length, generating a history's pairs is cheaper than deciding whether to prune it.
_LONG_HISTORY_THRESHOLD = 256

# Probing shuffles all remaining pairs several times, so pruning must eliminate most co-ratings.
_PRUNING_BENEFIT_THRESHOLD = 0.8


@dataclass(frozen=True)
class SkewSplit:
    """The ``ordinary`` cells to pair, and the cells of any skewed (``dominant``) users.

    Dominant cells flagged ``is_spared`` are pruned from ``paired`` and probed by join instead.
    """

    ordinary: DataFrame
    dominant: DataFrame | None

    @cached_property
    def paired(self) -> DataFrame:
        """The co-ratings of the unpruned cells, from `build_ordered_pairs`."""
        return build_ordered_pairs(self.ordinary)

    def supported(self, min_users: int) -> DataFrame:
        """Return co-ratings that are complete for pairs with at least ``min_users`` raters."""
        if self.dominant is None:
            return self.paired
        pruned_counts = matrix.audience_sizes(self.dominant.filter("is_spared"))
        max_missing = pruned_counts.select(F.max("audience")).scalar()
        counts = aggregate_by_pair(self.paired, count("*").alias("count"))
        return self.completed_for(
            counts.filter(col("count") + max_missing >= min_users)
        )

    def completed_for(self, pairs: DataFrame) -> DataFrame:
        """Return ``paired`` plus the pruned co-ratings of the distinct, ordered ``pairs``."""
        pruned = _with_side_suffix(
            self.dominant.filter("is_spared").drop("is_spared"), "a"
        )
        probes = lookup_join(
            symmetrise_pairs(pairs.select(*PAIR_KEYS)), pruned, "movie_a"
        )
        matched = lookup_join(
            probes, _with_side_suffix(self.dominant, "b"), ["user_id", "movie_b"]
        )
        deduplicated = matched.filter("movie_a < movie_b OR NOT is_spared_b").drop(
            "is_spared_b"
        )
        return self.paired.drop(partners.SALT_COLUMN).unionByName(
            canonicalise_pairs(deduplicated)
        )


def build_ordered_pairs(cells: DataFrame) -> DataFrame:
    """Build co-ratings with ``movie_a < movie_b``, keeping each pair's rows in one partition."""
    return partners.greater_partners(cells).pairs()


def summarise_pairs(
    cells: DataFrame, summarise: Callable[[DataFrame], DataFrame], min_users: int = 1
) -> DataFrame:
    """Summarise the `supported` co-ratings per pair, in batches if there are many."""
    split = split_skewed_users(cells, min_users)
    if split.dominant is not None:
        return summarise(split.supported(min_users))
    return partners.greater_partners(cells).in_waves(
        lambda batch: summarise(batch.pairs())
    )


def aggregate_by_pair(
    pairs: DataFrame, *aggregates: Column, by: Sequence[str] = ()
) -> DataFrame:
    """Aggregate co-ratings by pair and ``by``. `build_ordered_pairs` output needs no shuffle."""
    salt_columns = [name for name in pairs.columns if name == partners.SALT_COLUMN]
    return (
        pairs.groupBy(*PAIR_KEYS, *by, *salt_columns)
        .agg(*aggregates)
        .drop(partners.SALT_COLUMN)
    )


def between(cells_a: DataFrame, cells_b: DataFrame) -> DataFrame:
    """Return co-ratings that pair a movie in ``cells_a`` with a different movie in ``cells_b``.

    A long history on either side is split into chunks, and the other side is replicated to each.
    """
    matches = tiled_join(
        _with_side_suffix(cells_a, "a"), _with_side_suffix(cells_b, "b"), ["user_id"]
    )
    return matches.filter(col("movie_a") != col("movie_b"))


def filter_by_movies(
    rows: DataFrame, movies: DataFrame, max_pushdown: int = MAX_PUSHDOWN_MOVIES
) -> DataFrame:
    """Keep rows whose ``movie_id`` is in ``movies``, pushing down up to ``max_pushdown`` ids."""
    id_list = _to_sql_id_list(movies, max_pushdown)
    if id_list:
        return rows.filter(f"movie_id IN {id_list}")
    return lookup_join(
        rows, movies.select("movie_id").distinct(), "movie_id", "left_semi"
    )


def directed_pairs_for_movies(pairs: DataFrame, movies: DataFrame) -> DataFrame:
    """Symmetrise pairs, keeping only those involving ``movies`` if the ids can be pushed down."""
    id_list = _to_sql_id_list(movies, MAX_PUSHDOWN_MOVIES)
    predicate = f"movie_a IN {id_list} OR movie_b IN {id_list}" if id_list else "true"
    return symmetrise_pairs(pairs.filter(predicate))


def supported(cells: DataFrame, min_users: int) -> DataFrame:
    """Return ordered co-ratings, complete only for pairs with at least ``min_users`` raters."""
    return split_skewed_users(cells, min_users).supported(min_users)


def filter_popular_movies(cells: DataFrame, min_users: int) -> DataFrame:
    """Keep the cells of movies with at least ``min_users`` raters and add their ``audience``."""
    audiences = matrix.audience_sizes(cells).filter(col("audience") >= min_users)
    return materialize(lookup_join(cells, audiences, "movie_id"))


def split_skewed_users(cells: DataFrame, min_users: int) -> SkewSplit:
    """Prune long histories without losing any pair that has at least ``min_users`` raters.

    This uses prefix filtering. For each movie, only the ``min_users - 1`` raters with the longest
    histories can be pruned, so the common rater with the shortest history is kept for both movies.
    Completing a pair takes fewer than ``2 * min_users`` probes, however many histories are long.

    A user is dominant if pruning them eliminates more co-ratings than ordinary users generate with
    the same movies, each of which may cost a probe. This is decided independently for each user,
    but pruning is skipped entirely unless it eliminates most co-ratings overall.
    """
    if min_users < 2:
        return SkewSplit(cells, None)
    lengths = matrix.history_lengths(cells)
    is_long = col("movie_count") > _LONG_HISTORY_THRESHOLD
    pair_count = F.pow("movie_count", 2) / 2
    min_savings, long_history_pairs = lengths.select(
        F.sum(pair_count) * _PRUNING_BENEFIT_THRESHOLD, F.sum(when(is_long, pair_count))
    ).first()
    if not long_history_pairs or long_history_pairs < min_savings:
        return SkewSplit(cells, None)

    with_lengths = lookup_join(cells.select(*matrix.CELL_KEYS), lengths, "user_id")
    longest_first = [desc("movie_count"), "user_id"]
    top_raters = top_k(
        with_lengths.filter(is_long), ["movie_id"], longest_first, min_users - 1
    )
    probe_counts = (
        with_lengths.filter(~is_long)
        .groupBy("movie_id")
        .agg(F.sum("movie_count").alias("probes"))
    )
    candidates = materialize(
        top_raters.join(probe_counts, "movie_id", "left").fillna(0, "probes")
    )
    pairs_saved = count("*") * (F.max("movie_count") - count("*") / 2)
    savings = candidates.groupBy("user_id").agg(
        pairs_saved.alias("saved"), F.sum("probes").alias("probes")
    )
    dominant_users = savings.filter("saved > probes").drop("probes")
    if (dominant_users.select(F.sum("saved")).first()[0] or 0) < min_savings:
        return SkewSplit(cells, None)

    pruned = lookup_join(candidates, dominant_users, "user_id", "left_semi").select(
        *matrix.CELL_KEYS, "rank"
    )
    flagged = lookup_join(cells, pruned, matrix.CELL_KEYS, "left")
    flagged = materialize(
        flagged.select(*cells.columns, isnotnull("rank").alias("is_spared"))
    )
    ordinary = flagged.filter("NOT is_spared").drop("is_spared")
    return SkewSplit(
        ordinary,
        materialize(lookup_join(flagged, dominant_users, "user_id", "left_semi")),
    )


def distinct_pairs(*sources: DataFrame) -> DataFrame:
    """Return the distinct movie pairs across all sources."""
    return reduce(
        DataFrame.union, (source.select(*PAIR_KEYS) for source in sources)
    ).distinct()


def symmetrise_pairs(pairs: DataFrame) -> DataFrame:
    """Emit each pair in both directions in one pass. The other columns must be symmetric."""
    reversed_pair = struct(
        col("movie_b").alias("movie_a"), col("movie_a").alias("movie_b")
    )
    value_columns = [name for name in pairs.columns if name not in PAIR_KEYS]
    return pairs.select(
        inline(array(struct(*PAIR_KEYS), reversed_pair)), *value_columns
    )


def canonicalise_pairs(co_ratings: DataFrame, by: str = "movie") -> DataFrame:
    """Swap the ``_a`` and ``_b`` columns of the rows in which ``<by>_a`` is the greater value."""
    is_ordered = col(f"{by}_a") < col(f"{by}_b")
    base_names = [
        name.removesuffix("_a") for name in co_ratings.columns if name.endswith("_a")
    ]
    return co_ratings.withColumns(
        {
            base
            + suffix: when(is_ordered, col(base + suffix)).otherwise(
                col(base + other_suffix)
            )
            for base in base_names
            for suffix, other_suffix in (("_a", "_b"), ("_b", "_a"))
        }
    )


def _to_sql_id_list(movies: DataFrame, max_ids: int) -> str | None:
    """Format the movie ids as an SQL list, or return None if there are more than ``max_ids``."""
    ids = [
        str(row[0])
        for row in movies.select("movie_id").distinct().limit(max_ids + 1).collect()
    ]
    return f"({', '.join(ids) or 'NULL'})" if len(ids) <= max_ids else None


def _with_side_suffix(cells: DataFrame, side: str) -> DataFrame:
    renames = {
        name: f"{name}_{side}" for name in cells.columns if name not in matrix.CELL_KEYS
    }
    return cells.withColumnsRenamed({"movie_id": f"movie_{side}", **renames})
