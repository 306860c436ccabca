"""Tests that skew-handling operators return correct results and balance their partitions."""

import random
from collections import Counter
from itertools import accumulate, groupby
from unittest.mock import patch

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc, spark_partition_id

from reelwise.operators import (
    co_ratings,
    joins,
    matrix,
    ranking,
    similarity,
    tiling,
)
from reelwise.sources.dataset import load_profiles, load_ratings
from reelwise.sources.workspace import materialize
from tests.support import (
    assert_same_rows,
    final_plan,
    make_df,
    make_ratings_df,
    settings,
    collect_sorted,
)

NO_BROADCAST = {"spark.sql.autoBroadcastJoinThreshold": "-1"}
NO_COALESCING = {"spark.sql.adaptive.coalescePartitions.enabled": "false"}

# Key 0 holds two thirds of the rows.
SKEWED_ROWS = [(0 if i % 3 else i % 20 + 1, i) for i in range(240)]


@pytest.fixture
def rows(spark):
    return materialize(make_df(spark, SKEWED_ROWS, "key long, item long"))


def get_largest_partition_share(df):
    sizes = Counter(row[0] for row in df.select(spark_partition_id()).collect())
    return max(sizes.values()) / sum(sizes.values())


def test_lookup_join_between_aggregations_uses_aqe_skew_join(spark):
    facts = spark.range(0, 60_000, numPartitions=8).selectExpr(
        "if(id % 3 = 0, 0, id) AS key", "id"
    )
    key_counts = facts.groupBy("key").count()
    low_skew_thresholds = {
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
    }

    def get_aggregation_plan(joined):
        return final_plan(joined.groupBy("key").agg(F.sum(col("id") * col("count"))))

    with settings(spark, NO_BROADCAST | low_skew_thresholds):
        assert "skew=true" not in get_aggregation_plan(facts.join(key_counts, "key"))
        assert "skew=true" in get_aggregation_plan(
            joins.lookup_join(facts, key_counts, "key")
        )


@pytest.mark.parametrize("broadcast_bytes", [0, 1_000_000])
def test_stream_lookup_join_matches_inner_join(spark, rows, broadcast_bytes):
    key_counts = rows.groupBy("key").count()
    with settings(spark, NO_BROADCAST | NO_COALESCING):
        joined = joins.stream_lookup_join(rows, key_counts, "key", broadcast_bytes)
        assert_same_rows(joined, rows.join(key_counts, "key"))
        assert get_largest_partition_share(joined) < 0.35


def test_cached_join_input_is_salted_and_not_reshuffled(rows):
    key_counts = materialize(rows.groupBy("key").count())
    with joins.kept_in_place(rows, "key") as join:
        assert_same_rows(join(key_counts), rows.join(key_counts, "key"))
        assert get_largest_partition_share(join(key_counts)) < 0.45
        assert (
            "Exchange"
            not in final_plan(join(key_counts)).partition("InMemoryTableScan")[0]
        )


def test_tiled_join_matches_inner_join(spark, rows):
    right = rows.filter("item % 2 = 0 AND key < 15").toDF("key", "other")
    right = right.union(right.filter("other < 20"))
    with settings(spark, NO_COALESCING):
        tiled = tiling.tiled_join(rows, right, ["key"], strip_rows=10)
        assert_same_rows(tiled, rows.join(right, "key"))
        assert get_largest_partition_share(tiled) < 0.3


@pytest.mark.parametrize("strip_rows", [3, 10])
def test_tiled_self_join_yields_each_pair_once(rows, strip_rows):
    tiled = tiling.tiled_self_join(rows, ["key"], "item", strip_rows)
    expected = [
        (key_a, a, b)
        for key_a, a in SKEWED_ROWS
        for key_b, b in SKEWED_ROWS
        if key_a == key_b and a < b
    ]
    assert collect_sorted(tiled) == sorted(expected)
    assert get_largest_partition_share(tiled) < 0.3


def test_prefix_join_matches_inequality_join(spark):
    limits = make_df(spark, [(0,), (1,), (4,), (5,), (99,)], "reach long")
    positions = spark.range(1, 12).toDF("position")
    joined = tiling.prefix_join(limits, positions, strip_rows=4).select(
        "reach", "position"
    )
    assert_same_rows(joined, limits.join(positions, col("position") <= col("reach")))


@pytest.mark.parametrize("threshold", ["1000", "2"])
def test_top_k_with_and_without_window_group_limit(spark, rows, threshold):
    with settings(spark, {"spark.sql.optimizer.windowGroupLimitThreshold": threshold}):
        actual = collect_sorted(ranking.top_k(rows, ["key"], ["item"], 3))
    groups = groupby(sorted(SKEWED_ROWS), lambda row: row[0])
    assert actual == [
        (*row, n) for _, group in groups for n, row in enumerate(group, 1) if n <= 3
    ]


def test_window_operators_preserve_order_across_partitions(spark, rows):
    groups = [
        [item for _, item in group]
        for _, group in groupby(sorted(SKEWED_ROWS), lambda row: row[0])
    ]
    with settings(spark, NO_COALESCING):
        totals = ranking.with_running_total(
            rows, ["key"], ["item"], col("item"), "total"
        )
        next_values = ranking.with_next_value(rows, ["key"], ["item"], "item", "next")
        positions = ranking.with_position(rows, [], [desc("item")], "position")
        assert [row[2] for row in collect_sorted(totals)] == [
            n for g in groups for n in accumulate(g)
        ]
        assert [row[2] for row in collect_sorted(next_values)] == [
            n for g in groups for n in [*g[1:], None]
        ]
        assert collect_sorted(positions, "item", "position") == [
            (n, 240 - n) for n in range(240)
        ]
        assert get_largest_partition_share(totals) < 0.5


def test_filter_by_movies_in_list_and_join_strategies_match(spark, awkward_dir):
    ratings = load_ratings(spark, awkward_dir)
    profiles = load_profiles(spark, awkward_dir)
    filtered, joined = (
        co_ratings.filter_by_movies(ratings, profiles, limit) for limit in (1_000, 2)
    )
    assert_same_rows(filtered, joined.select(*filtered.columns))


@pytest.mark.parametrize(
    "movie", ["id", "least(id, 100)"], ids=["many movies", "one repeated row"]
)
def test_hot_user_profile_pairs_are_distributed_across_tasks(spark, movie):
    hot_ratings = spark.range(0, 200_000, numPartitions=100).selectExpr(
        "0L", movie, "4.0D"
    )
    regular_ratings = spark.range(50_000).selectExpr(
        "1 + id DIV 10", "id % 977", "3.0D"
    )
    ratings = hot_ratings.union(regular_ratings).toDF(*matrix.CELL_KEYS, "rating")
    with (
        settings(spark, NO_BROADCAST | {"spark.sql.shuffle.partitions": "64"}),
        patch.object(similarity, "from_co_ratings", lambda pairs: pairs),
    ):
        pairs = similarity.similarities_from(ratings, spark.range(100).toDF("movie_id"))
        sizes = [
            row[1] for row in pairs.groupBy(spark_partition_id()).count().collect()
        ]
    assert sum(sizes) > 19_999_000 and max(sizes) < sum(sizes) / 10


def test_partition_count_depends_on_join_output_size_not_cores(spark, rows):
    with settings(spark, {"spark.sql.shuffle.partitions": "8"}):
        with patch.object(joins, "MATCHES_PER_TASK", 1_000):
            assert (
                tiling.tiled_self_join(rows, ["key"], "item").rdd.getNumPartitions()
                == 13
            )
        spark.conf.unset("spark.sql.shuffle.partitions")
        assert joins.partition_count(rows) == 200


def make_ratings_with_crawlers(stars, crawlers):
    """Generate ratings for light users and crawlers with partly overlapping 400-movie histories."""
    rng = random.Random(1)
    regular_rows = [(i // 4, rng.randrange(420), rng.choice(stars)) for i in range(600)]
    overlapping_rows = [
        (user, movie, 4.0) for user in range(200, 204) for movie in range(user - 195)
    ]
    crawler_rows = [
        (-1 - crawler, movie, rng.choice(stars))
        for crawler in range(crawlers)
        for movie in [*range(30), *range(30 + 350 * crawler, 400 + 350 * crawler)]
        for _ in range(rng.choice([1, 1, 2, 3]))
    ]
    return [
        (*row, rng.randrange(100))
        for row in regular_rows + overlapping_rows + crawler_rows
    ]


def make_cells_with_crawlers(spark, stars, crawlers):
    return materialize(
        matrix.aggregate_cells(
            make_ratings_df(spark, make_ratings_with_crawlers(stars, crawlers))
        )
    )


def get_frequent_pairs(pairs, min_users):
    counts = pairs.groupBy(*co_ratings.PAIR_KEYS).agg(count("*").alias("shared_users"))
    return counts.filter(col("shared_users") >= min_users)


def test_crawlers_are_probed_for_candidate_pairs_only(spark):
    cells = make_cells_with_crawlers(spark, [3.0], crawlers=3)
    all_pairs = co_ratings.build_ordered_pairs(cells)
    pruned = co_ratings.supported(cells, 4)
    assert_same_rows(get_frequent_pairs(pruned, 4), get_frequent_pairs(all_pairs, 4))
    assert (
        0
        < get_frequent_pairs(pruned, 4).count()
        < pruned.count()
        < all_pairs.count() / 50
    )


@pytest.mark.parametrize("crawlers", [16, 17, 100])
def test_pair_pruning_is_exact_for_any_number_of_crawlers(spark, crawlers):
    cells = make_cells_with_crawlers(spark, [1.0, 3.0, 5.0], crawlers)
    all_pairs = co_ratings.build_ordered_pairs(cells)
    pruned = materialize(co_ratings.supported(cells, 20))
    assert_same_rows(get_frequent_pairs(pruned, 20), get_frequent_pairs(all_pairs, 20))
    assert all_pairs.count() > 79_000 * crawlers
    assert pruned.count() < 1_000 + 450 * crawlers
    assert (
        co_ratings.split_skewed_users(cells, 2).paired.count()
        < 1_000 + 1_250 * crawlers
    )
