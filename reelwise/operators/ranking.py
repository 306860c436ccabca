"""Ranks and running totals within groups, without shuffling a whole group to one task."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    collect_list,
    lead,
    lit,
    min_by,
    pmod,
    row_number,
    sort_array,
    spark_partition_id,
    struct,
    xxhash64,
)

from reelwise.operators.joins import partition_count
from reelwise.sources.workspace import materialize

Order = Sequence[Column | str]


def top_k(df: DataFrame, group_by: Sequence[str], order_by: Order, k: int) -> DataFrame:
    """Return the first ``k`` rows per group with a 1-based ``rank``, dropping ties beyond ``k``.

    Each task keeps only its local top ``k`` per group before the shuffle. Catalyst does this
    automatically up to ``windowGroupLimitThreshold``; above it, a salted first pass does the same.
    """
    if k < 1:
        raise ValueError(f"A top list needs a length of at least 1, not {k}.")
    if k > int(
        df.sparkSession.conf.get("spark.sql.optimizer.windowGroupLimitThreshold")
    ):
        salt = pmod(xxhash64(*df.columns), lit(partition_count(df)))
        df = _filter_by_rank(df, [*group_by, salt], order_by, k).drop("rank")
    return _filter_by_rank(df, group_by, order_by, k)


def collect_ranked(*fields: str) -> Column:
    """Return an aggregate that collects a group's `top_k` rows into an array sorted by rank."""
    return sort_array(collect_list(struct("rank", *fields)))


def with_running_total(
    df: DataFrame,
    group_by: Sequence[str],
    order_by: Order,
    amount: Column,
    output_col: str,
) -> DataFrame:
    """Add the running total of ``amount`` within each group, including the current row.

    Rows are range-partitioned into even slices that are summed independently. A group that spans
    several slices is offset by its total from the preceding ones. ``order_by`` must have no ties.
    """
    partitioned = _range_partition(df, group_by, order_by)
    preceding_window = _cross_slice_window(group_by).rowsBetween(
        Window.unboundedPreceding, -1
    )
    offsets = (
        partitioned.groupBy(*group_by, "_slice")
        .agg(F.sum(amount).alias("_total"))
        .select(
            *group_by, "_slice", F.sum("_total").over(preceding_window).alias("_across")
        )
    )
    running_window = _within_slice_window(group_by, order_by).rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    running_total = F.sum(amount).over(running_window) + coalesce("_across", lit(0))
    return _join_slice_boundaries(partitioned, offsets, group_by).select(
        *df.columns, running_total.alias(output_col)
    )


def with_position(
    df: DataFrame, group_by: Sequence[str], order_by: Order, output_col: str
) -> DataFrame:
    """Add a 1-based row number per group, or a global one if ``group_by`` is empty."""
    return with_running_total(df, group_by, order_by, lit(1), output_col)


def with_next_value(
    df: DataFrame,
    group_by: Sequence[str],
    order_by: Sequence[str],
    value_col: str,
    output_col: str,
) -> DataFrame:
    """Add ``value_col`` from the group's next row in ascending order, or null for the last row.

    ``value_col`` must not contain nulls.
    """
    partitioned = _range_partition(df, group_by, order_by)
    next_slice_values = (
        partitioned.groupBy(*group_by, "_slice")
        .agg(min_by(value_col, struct(*order_by)).alias("_first"))
        .select(
            *group_by,
            "_slice",
            lead("_first").over(_cross_slice_window(group_by)).alias("_across"),
        )
    )
    next_value = coalesce(
        lead(value_col).over(_within_slice_window(group_by, order_by)), "_across"
    )
    return _join_slice_boundaries(partitioned, next_slice_values, group_by).select(
        *df.columns, next_value.alias(output_col)
    )


def _filter_by_rank(
    df: DataFrame, group_by: Order, order_by: Order, k: int
) -> DataFrame:
    rank = row_number().over(Window.partitionBy(*group_by).orderBy(*order_by))
    return df.withColumn("rank", rank).filter(col("rank") <= k)


def _range_partition(
    df: DataFrame, group_by: Sequence[str], order_by: Order
) -> DataFrame:
    """Range-partition ``df`` and add the partition id as ``_slice``.

    Range boundaries are sampled, so the result is materialized to keep them stable across reads.
    """
    partitioned = df.repartitionByRange(*group_by, *order_by)
    return materialize(partitioned.withColumn("_slice", spark_partition_id()))


def _cross_slice_window(group_by: Sequence[str]) -> WindowSpec:
    return Window.partitionBy(*group_by).orderBy("_slice")


def _within_slice_window(group_by: Sequence[str], order_by: Order) -> WindowSpec:
    return Window.partitionBy(*group_by, "_slice").orderBy(*order_by)


def _join_slice_boundaries(
    partitioned: DataFrame, boundary_values: DataFrame, group_by: Sequence[str]
) -> DataFrame:
    """Broadcast join the non-null boundary values to their slices.

    At most one group crosses each boundary, so the broadcast has at most one row per slice.
    """
    non_null_values = boundary_values.filter(col("_across").isNotNull())
    return partitioned.join(broadcast(non_null_values), [*group_by, "_slice"], "left")
