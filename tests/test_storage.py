from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pytest
from pyspark.sql.functions import col, lit, raise_error

from reelwise import cli
from reelwise.plans import archive, genres
from reelwise.sources import workspace
from reelwise.sources.tables import Table, overwrite_table
from tests.support import (
    assert_same_rows,
    final_plan,
    make_df,
    plan_metric,
    settings,
    collect_sorted,
)

SCHEMA = "id long, value string"


@pytest.fixture
def rows(spark):
    return lambda *values: make_df(spark, values, SCHEMA)


@pytest.fixture
def keyed(spark, tmp_path):
    return Table(spark, str(tmp_path), SCHEMA, key=["id"])


def test_overwrite_replaces_existing_rows(rows, tmp_path):
    overwrite_table(rows((1, "old"), (2, "old")), str(tmp_path))
    assert collect_sorted(overwrite_table(rows((2, "new")), str(tmp_path))) == [
        (2, "new")
    ]


def test_add_is_idempotent_per_batch_id(spark, rows, tmp_path):
    table = Table(spark, str(tmp_path))
    for batch_id in ("2024-01-01 10:00/é", "later", "2024-01-01 10:00/é"):
        table.add(rows((1, batch_id)), batch_id)
    assert [value for _, value in collect_sorted(table.read())] == table.batches()
    assert table.batches() == ["2024-01-01 10:00/é", "later"]


def test_read_returns_latest_row_per_key(keyed, rows):
    assert collect_sorted(keyed.read()) == []
    keyed.add(rows((1, "a"), (2, "a"), (3, "a")), "a")
    keyed.add(rows((2, "b"), (3, "b")), "b")
    keyed.add(rows((3, None), (4, "c")), "c")
    assert collect_sorted(keyed.read()) == [(1, "a"), (2, "b"), (3, None), (4, "c")]
    assert collect_sorted(keyed.read(before="c")) == [(1, "a"), (2, "b"), (3, "b")]
    assert collect_sorted(keyed.read(matching=rows((2, ""), (2, "")).select("id"))) == [
        (2, "b")
    ]


def test_compaction_preserves_rows_and_batch_history(keyed, rows):
    for batch_id in "abc":
        keyed.add(rows((1, batch_id), (ord(batch_id), batch_id)), batch_id)
    expected = collect_sorted(keyed.read())
    keyed.compact(after=2)
    keyed.add(rows((1, "replayed")), "a")
    assert collect_sorted(keyed.read()) == expected
    assert len({Path(file).parent for file in keyed.read().inputFiles()}) == 1


def test_small_batches_avoid_full_rewrite_scan_and_shuffle(spark, keyed, rows):
    def get_table_bytes():
        return sum(file.stat().st_size for file in Path(keyed.path).rglob("*.parquet"))

    keyed.replace(
        spark.range(500_000).selectExpr(
            "id * 7 % 500000 AS id", "md5(string(id)) value"
        )
    )
    base_bytes = get_table_bytes()
    for i in range(100):
        keyed.add(rows((i, "once"), (499_999, str(i))).coalesce(1), str(i))
        keyed.compact()
    assert get_table_bytes() - base_bytes < base_bytes / 50
    assert len({Path(file).parent for file in keyed.read().inputFiles()}) < 20

    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        point_lookup = keyed.read(
            matching=rows((5, ""), (499_999, ""), (-1, "")).select("id")
        )
        assert collect_sorted(point_lookup) == [(5, "once"), (499_999, "99")]
        assert plan_metric(point_lookup, "Scan parquet", "numOutputRows") < 50_000
        bulk_lookup = keyed.read(matching=spark.range(0, 500_000, 100))
        assert len(bulk_lookup.collect()) == 5_000
        assert plan_metric(bulk_lookup, "Exchange", "shuffleRecordsWritten") < 25_000


def test_partial_compaction_preserves_tombstones(spark, tmp_path):
    schema = "id long, gone boolean"
    table = Table(spark, str(tmp_path), schema, key=["id"], tombstone="gone")
    table.add(spark.range(5_000).withColumn("gone", lit(False)), "base")
    for i in range(3):
        table.add(make_df(spark, [(i, True)], schema), str(i))
    table.compact(after=2)
    assert len({Path(file).parent for file in table.read().inputFiles()}) == 2
    assert (table.read().count(), table.read(before="1").count()) == (4_997, 4_999)


def test_run_command_prints_output_dir(spark, awkward_dir, capsys):
    cli.main(["run", "explode_genres", awkward_dir])
    output_dir = capsys.readouterr().out.splitlines()[0].removeprefix("Output folder: ")
    assert_same_rows(
        Table(spark, output_dir).read(), genres.explode_genres(spark, awkward_dir)
    )


def test_failed_write_leaves_table_unchanged(keyed, rows):
    keyed.add(rows((1, "safe")), "first")
    with pytest.raises(Exception, match="disk full"):
        failing_col = raise_error("disk full").cast("string")
        keyed.replace(keyed.read().withColumn("value", failing_col), "next")
    assert collect_sorted(keyed.read()) == [(1, "safe")]
    keyed.replace(rows((2, "retried")), "next")
    assert collect_sorted(keyed.read()) == [(2, "retried")]


def test_read_ignores_unrelated_directories(keyed, rows, tmp_path):
    rows((9, "stray")).write.parquet(f"{tmp_path}/notes")
    keyed.add(rows((1, "a")), "a")
    assert collect_sorted(keyed.read()) == [(1, "a")]


def test_scratch_scope_deletes_only_its_own_files(spark, rows):
    def exists(df):
        return Path(urlparse(df.inputFiles()[0]).path).exists()

    outer = workspace.materialize(rows((1, "a")))
    with workspace.scratch_scope(spark):
        inner = workspace.materialize(outer)
        assert exists(inner)
    assert exists(outer) and not exists(inner)
    assert spark.conf.get("spark.checkpoint.dir") in outer.inputFiles()[0]


@pytest.mark.parametrize(
    "master", ["yarn", "spark://host:7077", "local-cluster[2,1,1024]"]
)
def test_cluster_requires_shared_checkpoint_dir(master):
    fake_sc = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        workspace.shared_folder(SimpleNamespace(conf={}, sparkContext=fake_sc))


def test_reading_one_genre_uses_partition_pruning(spark, awkward_dir, tmp_path):
    all_stats = genres.genre_user_stats(spark, awkward_dir, str(tmp_path))
    for genre in ("", "heist", "Épopée", "Kids' / 1%"):
        stats = genres.read_genre_stats(spark, str(tmp_path), genre)
        assert_same_rows(stats, all_stats.filter(col("genre") == genre))
        assert (
            stats.count() > 0
            and "PartitionFilters: [isnotnull(genre_key" in final_plan(stats)
        )


def test_timestamp_bucket_output_is_partitioned_by_bucket(spark, awkward_dir, tmp_path):
    archive.timestamp_bucket(spark, awkward_dir, str(tmp_path))
    (partition_dir,) = tmp_path.glob("*/bucket=9")
    assert {
        row.ts % 10 for row in spark.read.parquet(str(partition_dir)).collect()
    } == {9}
