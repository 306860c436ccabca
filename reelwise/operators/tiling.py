"""Skew-resistant many-to-many joins that split hot keys across tasks.

Adaptive query execution detects skew from a join's input size, so it misses keys where only the
output is large. These joins salt each side of a hot key into buckets (strips) and join each pair
of strips separately (a tile), distributing the key's work across tasks. Small keys fit in one tile
and are not replicated.

Inputs are scanned twice, first to count rows per key, so they should be materialized or cheap to
recompute.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    col,
    collect_list,
    count_if,
    explode,
    expr,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    size,
    sort_array,
    spark_partition_id,
    struct,
    xxhash64,
)

from reelwise.operators.joins import (
    ROWS_PER_TASK,
    lookup_join,
    repartition_for_fanout,
    partition_count,
)
from reelwise.sources.workspace import materialize

# Target rows per strip, so that a tile produces about a million output rows.
STRIP_ROWS = 1_024

_TILE_COLUMNS = ["_row", "_column"]

# Broadcast up to this many hot keys to avoid shuffling the input. Larger sets use a regular join.
_MAX_BROADCAST_KEYS = 200_000


def tiled_join(
    left: DataFrame, right: DataFrame, on: Sequence[str], strip_rows: int = STRIP_ROWS
) -> DataFrame:
    """Inner join two DataFrames where a key may have many distinct rows on both sides."""
    left_tiles, right_tiles, join_keys = replicate_to_tiles(left, right, on, strip_rows)
    return left_tiles.join(right_tiles.hint("merge"), join_keys).drop(*_TILE_COLUMNS)


def replicate_to_tiles(
    left: DataFrame, right: DataFrame, on: Sequence[str], strip_rows: int
) -> tuple[DataFrame, DataFrame, list[str]]:
    """Replicate each row to its strip's tiles, and return both sides and the tile join keys."""
    tagged_keys = left.selectExpr(*on, "true AS _is_left").union(
        right.selectExpr(*on, "false")
    )
    key_counts = tagged_keys.groupBy(*on).agg(
        count_if("_is_left").alias("_rows"),
        count_if(~col("_is_left")).alias("_columns"),
    )
    hot_keys, match_count = measure_skew(
        key_counts, on, strip_rows, "double(_rows) * _columns"
    )
    join_keys = list(on) if hot_keys is None else [*on, *_TILE_COLUMNS]

    def salt_and_repartition(
        df: DataFrame, strip_col: str, other_strip_col: str
    ) -> DataFrame:
        if hot_keys is not None:
            with_strip_counts = lookup_join(df, hot_keys, on, "left").fillna(
                1, ["_rows", "_columns"]
            )
            df = with_strip_counts.filter(col(f"{other_strip_col}s") > 0).select(
                *df.columns,
                _assign_strip(df.columns, f"{strip_col}s").alias(strip_col),
                _explode_strip_ids(f"{other_strip_col}s").alias(other_strip_col),
            )
        return repartition_for_fanout(df, *join_keys, matches=match_count)

    return (
        salt_and_repartition(left, "_row", "_column"),
        salt_and_repartition(right, "_column", "_row"),
        join_keys,
    )


def tiled_self_join(
    rows: DataFrame, on: Sequence[str], item_col: str, strip_rows: int = STRIP_ROWS
) -> DataFrame:
    """Join each row to the rows with the same key and a greater ``item_col`` value.

    Non-key columns appear twice, as ``<name>_a`` and ``<name>_b``. Only one triangle of the tile
    matrix is generated, and both sides reuse the same shuffle.
    """
    value_cols = [name for name in rows.columns if name not in on]
    join_keys = list(on)
    condition = f"{item_col}_a < {item_col}_b"
    key_counts = rows.groupBy(*on).agg(F.count("*").alias("_strips"))
    hot_keys, match_count = measure_skew(
        key_counts, on, strip_rows, "pow(_strips, 2) / 2"
    )
    if hot_keys is not None:
        rows = _replicate_to_triangle(rows, on, hot_keys)
        join_keys.append("_tile")
        # Rows in the same strip share all of its tiles, so pair them only in the diagonal tile.
        condition += (
            " AND (_own_a <> _own_b OR _own_a = _other_a AND _own_b = _other_b)"
        )

    tiles = repartition_for_fanout(rows, *join_keys, matches=match_count)
    side_a, side_b = (
        tiles.withColumnsRenamed(
            {name: name + suffix for name in tiles.columns if name not in join_keys}
        )
        for suffix in ("_a", "_b")
    )
    pairs = side_a.join(side_b.hint("merge"), join_keys).filter(condition)
    return pairs.select(
        *on, *(name + suffix for name in value_cols for suffix in ("_a", "_b"))
    )


def pack_strips(rows: DataFrame, on: Sequence[str], item_col: str) -> DataFrame:
    """Materialize one row per strip, with its index ``_own`` and the key's strip count ``_strips``.

    Each non-key column is collected into an array, sorted by ``item_col`` ascending.
    """
    value_cols = [
        item_col,
        *(name for name in rows.columns if name not in (*on, item_col)),
    ]
    key_counts = rows.groupBy(*on).agg(F.count("*").alias("_strips"))
    hot_keys, row_count = measure_skew(key_counts, on, STRIP_ROWS, "_strips")
    if hot_keys is None:
        with_strip_counts = rows.withColumn("_strips", lit(1).cast("long"))
    else:
        with_strip_counts = lookup_join(rows, hot_keys, on, "left").fillna(1, "_strips")
    salted = with_strip_counts.withColumn(
        "_own", _assign_strip(rows.columns, "_strips")
    )
    num_partitions = partition_count(rows, row_count, ROWS_PER_TASK)
    strips = salted.repartition(num_partitions, *on, "_own").groupBy(
        *on, "_own", "_strips"
    )
    packed = strips.agg(sort_array(collect_list(struct(*value_cols))).alias("_rows"))
    array_cols = {name: col("_rows")[name] for name in value_cols}
    return materialize(packed.withColumns(array_cols).drop("_rows"))


def strip_pairs(strips: DataFrame, on: Sequence[str]) -> DataFrame:
    """Return all ordered pairs of `pack_strips` rows per key, flagging self-pairs as ``_is_own``.

    Array columns appear twice, as ``<name>_a`` and ``<name>_b``. Both sides reuse the same shuffle.
    """
    value_cols = [
        name for name in strips.columns if name not in (*on, "_own", "_strips")
    ]
    match_count = strips.select(
        F.sum(F.pow(size(value_cols[0]), 2) * col("_strips"))
    ).first()[0]
    # Spark would otherwise infer this filter on one side only, which prevents shuffle reuse.
    non_null = strips.filter(col(value_cols[0]).isNotNull())
    replicated = non_null.select(
        *on, *value_cols, "_own", _explode_strip_ids("_strips").alias("_other")
    )
    join_keys = [*on, "_tile"]
    tiles = repartition_for_fanout(
        _with_tile_id(replicated), *join_keys, matches=match_count or 0
    )
    side_a, side_b = (
        tiles.withColumnsRenamed(
            {name: name + suffix for name in tiles.columns if name not in join_keys}
        )
        for suffix in ("_a", "_b")
    )
    pairs = side_a.join(side_b.hint("merge"), join_keys).filter(
        "_own_a + _own_b = _other_a + _other_b"
    )
    array_cols = (name + suffix for suffix in ("_a", "_b") for name in value_cols)
    return pairs.select(*on, *array_cols, expr("_own_a = _own_b AS _is_own"))


def prefix_join(
    rows: DataFrame,
    ranked: DataFrame,
    on: Sequence[str] = (),
    strip_rows: int = STRIP_ROWS,
) -> DataFrame:
    """Join each row to the ``ranked`` rows with the same key and ``position <= reach``.

    A plain inequality would be planned as a nested-loop join. Instead, each row is exploded into
    strips and then positions for an equi-join, which also distributes large ranges across tasks.
    """
    strip_starts = sequence(lit(1).cast("long"), col("reach"), lit(strip_rows))
    strips = rows.filter(col("reach") > 0).withColumn("_start", explode(strip_starts))
    positions = sequence("_start", least(col("_start") + strip_rows - 1, col("reach")))
    exploded = repartition_for_fanout(strips, *strips.columns).withColumn(
        "position", explode(positions)
    )
    return lookup_join(exploded, ranked, [*on, "position"]).drop("_start")


def measure_skew(
    key_counts: DataFrame, on: Sequence[str], strip_rows: int, matches: str
) -> tuple[DataFrame | None, float]:
    """Return the hot keys with their strip counts, and the sum of ``matches`` over all keys.

    A key is hot if it needs more than one strip. The first value is None if no key does.
    """
    count_cols = [name for name in key_counts.columns if name not in on]
    is_hot = " OR ".join(f"{name} > {strip_rows}" for name in count_cols)
    hot_key_count, match_count = key_counts.selectExpr(
        f"count_if({is_hot})", f"sum({matches})"
    ).first()
    if not hot_key_count:
        return None, match_count or 0
    strip_counts = {name: ceil(col(name) / strip_rows) for name in count_cols}
    hot_keys = materialize(key_counts.filter(is_hot).withColumns(strip_counts))
    return broadcast_if_few(hot_keys, hot_key_count), match_count


def broadcast_if_few(df: DataFrame, count: int) -> DataFrame:
    """Add a broadcast hint to a narrow DataFrame if its row ``count`` is within the threshold."""
    return broadcast(df) if count <= _MAX_BROADCAST_KEYS else df


def _replicate_to_triangle(
    rows: DataFrame, on: Sequence[str], hot_keys: DataFrame
) -> DataFrame:
    with_strip_counts = lookup_join(rows, hot_keys, on, "left").fillna(1, "_strips")
    replicated = with_strip_counts.select(
        *rows.columns,
        _assign_strip(rows.columns, "_strips").alias("_own"),
        _explode_strip_ids("_strips").alias("_other"),
    )
    return _with_tile_id(replicated)


def _with_tile_id(replicated: DataFrame) -> DataFrame:
    low = least("_own", "_other")
    high = greatest("_own", "_other")
    return replicated.withColumn("_tile", high * high + low)


def _assign_strip(columns: Sequence[str], strip_count_col: str) -> Column:
    """Assign each row to a strip by hash.

    Including the input partition ID spreads duplicate rows and is deterministic on task retry.
    """
    return pmod(xxhash64(*columns, spark_partition_id()), strip_count_col)


def _explode_strip_ids(strip_count_col: str) -> Column:
    return explode(sequence(lit(0), col(strip_count_col) - 1))
