"""Many-to-few joins that keep partitions balanced when the join key is skewed."""

from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from itertools import pairwise
from math import ceil

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    explode,
    expr,
    lit,
    octet_length,
    pmod,
    sequence,
    struct,
    to_json,
    xxhash64,
)

from reelwise.sources.workspace import materialize

Joiner = Callable[[DataFrame], DataFrame]

MATCHES_PER_TASK = 10_000_000

# Target size for tasks that sort or group their rows in memory.
ROWS_PER_TASK = 750_000

_ROWS_PER_BLOCK = 3_000_000
_MAX_PARTITIONS = 200_000
_KEY_HASH_BUCKETS = 2**22
_MAX_PUSHDOWN_KEYS = 4_096
_MAX_KEY_RANGES = 32


def lookup_join(
    rows: DataFrame, table: DataFrame, on: str | Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join ``rows``, which may have hot keys, to a lookup ``table`` with few rows per key.

    Spark broadcasts the table if it is below the session's threshold. Otherwise, adaptive query
    execution (AQE) splits skewed partitions, unless the join shares its partitioning with an
    upstream or downstream aggregation, which is the usual case here. Adding a hash of the key to
    the join keys gives the join its own partitioning, so that AQE can split it.
    """
    keys = [on] if isinstance(on, str) else list(on)
    key_hash = F.hash(*keys)
    hashed_rows, hashed_table = (
        side.withColumn("_route", key_hash) for side in (rows, table)
    )
    return hashed_rows.join(hashed_table, [*keys, "_route"], how).drop("_route")


def stream_lookup_join(
    stream: DataFrame,
    table: DataFrame,
    on: str,
    broadcast_bytes: int = 64 * 2**20,
    salt_count: int = 32,
) -> DataFrame:
    """Perform an inner `lookup_join` for stateful streams, where AQE is unavailable.

    The table is materialized and sized once. It is broadcast if its JSON size is at most
    ``broadcast_bytes``. Otherwise it is replicated ``salt_count`` times for a salted join.
    """
    table = materialize(table)
    size_bytes = table.agg(F.sum(octet_length(to_json(struct("*"))))).first()[0] or 0
    if size_bytes <= broadcast_bytes:
        return stream.join(broadcast(table), on)
    salted = stream.withColumn(
        "_salt", pmod(xxhash64(*stream.columns), lit(salt_count))
    )
    replicated = table.withColumn(
        "_salt", explode(sequence(lit(0), lit(salt_count - 1)))
    )
    return salted.join(replicated, [on, "_salt"]).drop("_salt")


@contextmanager
def kept_in_place(rows: DataFrame, key: str) -> Iterator[Joiner]:
    """Partition and cache ``rows``, and yield a function that joins to them without reshuffling.

    Intended for iterative algorithms. An integer ``key`` with more rows than an average partition
    is salted over as many partitions as it needs; there are fewer such keys than partitions. The
    cache keeps its lineage, so partitions are recomputed if an executor is lost. Results must be
    materialized before the context exits.
    """
    key_counts = rows.groupBy(key).count()
    rows_per_partition = key_counts.select(
        F.sum("count") / partition_count(rows)
    ).scalar()
    salts_per_key = key_counts.select(
        key, F.ceil(col("count") / rows_per_partition).alias("salts")
    )
    hot_key_entries = ", ".join(
        f"{row[key]}L, {row.salts}L"
        for row in salts_per_key.filter("salts > 1").collect()
    )
    keys = [key, "_salt"] if hot_key_entries else [key]
    if hot_key_entries:
        salt_count = expr(
            f"coalesce(try_element_at(map({hot_key_entries}), {key}), 1L)"
        )
        rows = rows.withColumn("_salt", pmod(xxhash64(*rows.columns), salt_count))
    cached = repartition_for_fanout(rows, *keys).sortWithinPartitions(*keys).persist()

    def join(table: DataFrame) -> DataFrame:
        if hot_key_entries:
            table = table.withColumn("_salt", explode(sequence(lit(0), salt_count - 1)))
        return cached.join(
            repartition_for_fanout(table, *keys).hint("merge"), keys
        ).drop("_salt")

    try:
        # Spark uses a cache's partitioning only after the cache is populated.
        cached.count()
        yield join
    finally:
        cached.unpersist()


def filter_by_keys(
    rows: DataFrame, keys: DataFrame, sorted_by: str | None = None
) -> DataFrame:
    """Semi-join a large table to the distinct ``keys`` without shuffling the whole table.

    Rows are prefiltered by broadcast key hashes before the exact join. The broadcast holds at most
    `_KEY_HASH_BUCKETS` integers, regardless of the key count. If the table is stored ``sorted_by``
    an integer key column, a small key set also lets the scan skip most of the data.
    """
    if sorted_by and dict(keys.dtypes).get(sorted_by) == "bigint":
        values = (
            keys.select(sorted_by)
            .dropna()
            .distinct()
            .limit(_MAX_PUSHDOWN_KEYS + 1)
            .collect()
        )
        if len(values) <= _MAX_PUSHDOWN_KEYS:
            rows = rows.filter(
                _build_range_filter(sorted_by, sorted(row[0] for row in values))
            )
    bucket = pmod(F.hash(*keys.columns), lit(_KEY_HASH_BUCKETS))
    cast_keys = keys.select(
        *(col(name).cast(rows.schema[name].dataType) for name in keys.columns)
    )
    key_buckets = broadcast(cast_keys.select(bucket.alias("_slot")).distinct())
    candidates = rows.join(key_buckets, bucket == col("_slot"), "left_semi")
    return lookup_join(candidates, cast_keys, keys.columns, "left_semi").select(
        *rows.columns
    )


def partition_count(
    rows: DataFrame, matches: float = 0, per_task: int | None = None
) -> int:
    """Return the session's shuffle partition count, scaled up if needed for ``matches`` rows."""
    configured = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return max(
        configured, min(ceil(matches / (per_task or MATCHES_PER_TASK)), _MAX_PARTITIONS)
    )


def repartition_for_fanout(
    rows: DataFrame, *keys: str, matches: float = 0
) -> DataFrame:
    """Repartition by ``keys`` before a fan-out, sized for ``matches`` output rows if known.

    An explicit count stops AQE from coalescing partitions that are small only before the fan-out.
    """
    return rows.repartition(partition_count(rows, matches), *keys)


def block_count(rows: DataFrame, per_block: int | None = None) -> int:
    """Return the number of blocks for materialized ``rows`` that tasks hold as arrays.

    Vectors are copied to every block that needs them, so use as few as memory and cores allow.
    """
    min_blocks = ceil(rows.count() / (per_block or _ROWS_PER_BLOCK))
    return max(rows.sparkSession.sparkContext.defaultParallelism, min_blocks)


def _build_range_filter(column: str, values: list[int]) -> str:
    """Build a range predicate for Parquet pruning, splitting sorted values at the widest gaps."""
    if not values:
        return "false"
    split_points = sorted(
        range(1, len(values)), key=lambda i: values[i - 1] - values[i]
    )
    ranges = pairwise(sorted([0, *split_points[: _MAX_KEY_RANGES - 1], len(values)]))
    return " OR ".join(
        f"({column} >= {values[start]} AND {column} <= {values[end - 1]})"
        for start, end in ranges
    )
