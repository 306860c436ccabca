"""Generate co-ratings in the task that aggregates them, to avoid shuffling pairs.

Most movie pairs have a single rater, so map-side aggregation barely reduces them. Instead, each
cell is partitioned by movie and carries its partners (the same user's other cells) as plain arrays.
A movie with too many partners for one task is salted by partner id. Either way, all co-ratings of
a pair end up in one partition, and the partition count scales with the number of pairs.
"""

from collections.abc import Callable
from dataclasses import dataclass
from functools import reduce
from math import ceil

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    arrays_zip,
    col,
    explode,
    expr,
    inline,
    lit,
    pmod,
    posexplode,
    size,
    xxhash64,
)

from reelwise.operators import tiling
from reelwise.operators.joins import lookup_join, partition_count
from reelwise.sources.workspace import materialize

SALT_COLUMN = "_lane"
PARTITION_KEYS = ["movie_a", SALT_COLUMN]

# A task's pair sums must fit in memory, and a wave's shuffled lists must fit on disk.
MATCHES_PER_TASK = 1_500_000
MATCHES_PER_WAVE = 400_000_000

_LANE_MATCHES = MATCHES_PER_TASK // 2

# Every wave rescans all histories, so past this limit waves grow in size rather than number.
_MAX_WAVES = 16


@dataclass(frozen=True)
class PartnerLists:
    """Cells (``_a`` columns) with partner arrays (``_b`` columns) totalling ``matches`` entries."""

    rows: DataFrame
    matches: float

    def placed(self, by_range: bool = False) -> DataFrame:
        """Repartition the rows by `PARTITION_KEYS`, using range partitioning if ``by_range``."""
        num_partitions = partition_count(self.rows, self.matches, MATCHES_PER_TASK)
        return (self.rows.repartitionByRange if by_range else self.rows.repartition)(
            num_partitions, *PARTITION_KEYS
        )

    def pairs(self, by_range: bool = False) -> DataFrame:
        """Explode to one row per cell and partner.

        Grouping the result by pair and `SALT_COLUMN` needs no further shuffle.
        """
        partner_cols = [name for name in self.rows.columns if name.endswith("_b")]
        other_cols = [name for name in self.rows.columns if name not in partner_cols]
        return self.placed(by_range).select(
            *other_cols, inline(arrays_zip(*partner_cols))
        )

    def waves(self) -> list["PartnerLists"]:
        """Split the lists into waves to shuffle sequentially. Each ``movie_a`` is in only one."""
        num_waves = wave_count(self.matches)
        if num_waves == 1:
            return [self]
        wave_id = pmod(xxhash64("movie_a"), lit(num_waves))
        wave_rows = (self.rows.filter(wave_id == wave) for wave in range(num_waves))
        return [PartnerLists(rows, self.matches / num_waves) for rows in wave_rows]

    def in_waves(self, aggregate: Callable[["PartnerLists"], DataFrame]) -> DataFrame:
        """Apply ``aggregate`` to one wave at a time and union the results.

        ``aggregate`` must process each ``movie_a`` independently.
        """
        waves = self.waves()
        if len(waves) == 1:
            return aggregate(self)
        return reduce(DataFrame.union, (materialize(aggregate(wave)) for wave in waves))


def wave_count(matches: float) -> int:
    """Return the number of sequential shuffle waves to use for ``matches`` list entries."""
    return max(1, min(ceil(matches / MATCHES_PER_WAVE), _MAX_WAVES))


def all_partners(cells: DataFrame) -> PartnerLists:
    """Pair each cell with all cells of the same user, including itself."""
    strips = _strips(cells)
    return _salt_hot_movies(
        _pair_cells_with_strips(strips).drop("_place", "_is_own"),
        strips,
        "size(movie) * _strips",
    )


def greater_partners(cells: DataFrame) -> PartnerLists:
    """Pair each cell with the same user's cells that have a greater movie id."""
    strips = _strips(cells)
    rows = _pair_cells_with_strips(strips)
    skip_count = expr(
        "if(_is_own AND NOT get(movie_b, _place + 1) <=> movie_a, _place + 1,"
        " size(filter(movie_b, movie -> movie <= movie_a)))"
    )
    partner_slices = {
        name: F.slice(name, col("_place") + 1, size("movie_b") - col("_place"))
        for name in rows.columns
        if name.endswith("_b")
    }
    rows = rows.filter("element_at(movie_b, -1) > movie_a").withColumn(
        "_place", skip_count
    )
    rows = rows.withColumns(partner_slices).drop("_place", "_is_own")
    return _salt_hot_movies(rows, strips, "(size(movie) - _place) * _strips - 1")


def _strips(cells: DataFrame) -> DataFrame:
    return tiling.pack_strips(
        cells.withColumnRenamed("movie_id", "movie"), ["user_id"], "movie"
    )


def _pair_cells_with_strips(strips: DataFrame) -> DataFrame:
    """Pair each cell with every strip of its history. ``_place`` is its index in its own strip."""
    tiles = tiling.strip_pairs(strips, ["user_id"])
    cell_cols = [name for name in tiles.columns if name.endswith("_a")]
    other_cols = [name for name in tiles.columns if name not in cell_cols]
    cells = posexplode(arrays_zip(*cell_cols)).alias("_place", "_cell")
    return tiles.select(*other_cols, cells).select("_cell.*", *other_cols, "_place")


def _salt_hot_movies(
    rows: DataFrame, strips: DataFrame, partner_count_expr: str
) -> PartnerLists:
    """Salt and split the lists of movies whose partner count exceeds half a task's capacity."""
    cells = strips.select("*", posexplode("movie").alias("_place", "movie_a"))
    workloads = cells.groupBy("movie_a").agg(
        F.sum(expr(partner_count_expr)).alias("_lanes")
    )
    hot_movies, matches = tiling.measure_skew(
        workloads, ["movie_a"], _LANE_MATCHES, "_lanes"
    )
    if hot_movies is None:
        # Spark would optimize a literal salt out of the grouping keys and then reshuffle the pairs.
        return PartnerLists(
            rows.withColumn(SALT_COLUMN, pmod("movie_a", lit(1))), matches
        )

    salts_expr = "if(_lanes IS NULL, array(0L), transform(movie_b, id -> pmod(xxhash64(id), _lanes)))"
    filtered_partners = {
        name: expr(
            f"if(_lanes IS NULL, {name}, filter({name}, (value, i) -> _lane_of[i] = {SALT_COLUMN}))"
        )
        for name in rows.columns
        if name.endswith("_b")
    }
    salted = (
        lookup_join(rows, hot_movies, "movie_a", "left")
        .withColumn("_lane_of", expr(salts_expr))
        .withColumn(SALT_COLUMN, explode(array_distinct("_lane_of")))
    )
    return PartnerLists(
        salted.withColumns(filtered_partners).drop("_lanes", "_lane_of"), matches
    )
