"""Tests for the CSV jobs and the CLI, using a synthetic dataset small enough to verify by hand."""

import ast

import pytest

from reelwise import cli
from reelwise.plans import csv_reports
from reelwise.sources.tables import Table
from tests.support import make_df, collect_sorted

MOVIES = """\
1,Alpha (1995),Action|Comedy
2,"Beta, The (1996)",Action
3,Café (2001),Comedy| Drama
10,Delta (2003),(none given)
11,Unrated (2004),Horror
12,Broken row
"""

# Movie 99 is not in the catalogue.
RATINGS = """\
1,1,4.0,101
1,2,4.5,102
1,3,2.0,103
2,1,3.0,104
2,2,4.0,105
3,1,5.0,106
3,3,1.0,107
3,10,4.0,108
4,2,2.0,109
4,3,3.0,110
5,1,1.0,111
6,2,5.0,112
6,99,3.0,113
7,1,1.0,114
"""

PERSONAL = "0,1,4,200\n0,2,2,200\n0,10,0,200\n"


@pytest.fixture
def site(tmp_path):
    for name, content in {
        "movies.csv": MOVIES,
        "ratings.csv": RATINGS,
        "me.csv": PERSONAL,
    }.items():
        (tmp_path / name).write_text(content, encoding="utf-8")
    return tmp_path


def read_report_lines(report_dir):
    (part_file,) = report_dir.glob("part-*")
    return part_file.read_text(encoding="utf-8").splitlines()


def run_leaderboard(spark, data_dir, board, **options):
    paths = [str(data_dir / name) for name in ("ratings.csv", "movies.csv", "out")]
    csv_reports.leaderboard_from_files(spark, *paths, board, **options)
    return read_report_lines(data_dir / "out")


def run_recommendations(spark, data_dir, **options):
    paths = [str(path) for path in (data_dir, data_dir / "me.csv", data_dir / "out")]
    report = csv_reports.recommendations_from_files(spark, *paths, **options)
    return [
        (row.movie_id, round(row.score, 6)) for row in report.orderBy("rank").collect()
    ]


@pytest.mark.parametrize(
    ("board", "action"),
    [
        ("count", {"1": 2, "2": 2, "3": 1, "4": 1, "5": 1}),
        ("total", {"1": (2, 3), "2": (2, 2), "3": (1, 3), "4": (1, 2), "6": (1, 2)}),
        (
            "genre_mean",
            {"1": (2, 4.2), "2": (2, 3.5), "3": (1, 5), "6": (1, 5), "4": (1, 2)},
        ),
        (
            "overall_mean",
            {"1": (2, 3.5), "2": (2, 3.5), "6": (1, 4), "3": (1, 3.3), "4": (1, 2.5)},
        ),
    ],
)
def test_each_leaderboard_breaks_ties_by_its_own_metric(spark, site, board, action):
    users_by_genre = dict(map(ast.literal_eval, run_leaderboard(spark, site, board)))
    assert list(users_by_genre) == ["(none given)", "Action", "Comedy", "Drama"]
    assert users_by_genre["Action"] == list(action.items())


def test_leaderboard_line_format(spark, site):
    drama_line = run_leaderboard(spark, site, "genre_mean")[-1]
    assert (
        drama_line == "('Drama', [('4', (1, 3.0)), ('1', (1, 2.0)), ('3', (1, 1.0))])"
    )


@pytest.mark.parametrize(
    ("options", "expected"),
    [
        ({}, [(10, 4.0), (3, 3.036023), (99, 2.0)]),
        ({"n": 2}, [(10, 4.0), (3, 3.036023)]),
        ({"k": 1}, [(3, 4.0), (10, 4.0), (99, 2.0)]),
        ({"opening_pairs_only": True}, [(2, 4.0), (3, 3.0), (99, 2.0)]),
    ],
)
def test_recommendation_modes(spark, site, options, expected):
    assert run_recommendations(spark, site, **options) == expected


def test_empty_profile_writes_header_only(spark, site):
    (site / "me.csv").write_text("0,1,0,200\n")
    assert run_recommendations(spark, site) == []
    assert read_report_lines(site / "out") == ["Movies recommended for you:"]


def test_leaderboard_command(spark, site):
    paths = [f"{site}/ratings.csv", f"{site}/movies.csv", f"{site}/out"]
    cli.main(["leaderboard", *paths, "--top", "1"])
    assert read_report_lines(site / "out")[1] == "('Action', [('1', (2, 3))])"


def test_import_train_and_recommend_end_to_end(spark, site):
    commands = [
        "import {0} {0}/data --profiles-file {0}/me.csv",
        "run item_cosine {0}/data --output-dir {0}/model",
        "run recommend {0}/data --model-dir {0}/model --result-dir {0}/lists",
    ]
    for command in commands:
        cli.main(command.format(site).split())
    recs = Table(spark, f"{site}/lists").read()
    assert collect_sorted(recs, "rank", "title") == [
        (1, "Delta (2003)"),
        (2, "Café (2001)"),
        (3, None),
    ]
    quarantine = spark.read.parquet(f"{site}/data/quarantine/movies")
    assert collect_sorted(quarantine, "line", "reason") == [
        ("12,Broken row", "bad_shape")
    ]


def test_watch_command_loads_a_file_once(spark, site):
    (site / "landing").mkdir()
    (site / "landing" / "monday.csv").write_text(RATINGS)
    for _ in range(2):
        cli.main(["watch", f"{site}/landing", f"{site}/loaded"])
    assert Table(spark, f"{site}/loaded/ratings").read().count() == 14


def test_jobs_command_describes_every_job(capsys):
    cli.main(["jobs"])
    lines = capsys.readouterr().out.splitlines()
    assert [line.split(":")[0] for line in lines] == list(cli.get_table_jobs())
    assert all(line.endswith(".") for line in lines)


@pytest.mark.parametrize(
    ("command", "message"),
    [
        ("recommend {0}", "personal_file"),
        ("recommend {0} {0}/nobody.csv", "no input at {0}/nobody.csv"),
        ("recommend {0} {0}/me.csv --top 0", "positive"),
        ("recommend {0} {0}/me.csv --strict", "12,Broken row"),
        ("leaderboard {0}/ratings.csv {0}/movies.csv {0}", "exists already"),
        (
            "leaderboard {0}/ratings.csv {0}/movies.csv {0}/out --strict",
            "12,Broken row",
        ),
        ("run rating_count {0} --batch monday", "does not take --batch"),
        ("run rating_count {0}/nowhere", "no input at"),
    ],
)
def test_invalid_commands_exit_with_error_message(
    spark, site, capsys, command, message
):
    with pytest.raises(SystemExit) as exc_info:
        cli.main(command.format(site).split())
    assert exc_info.value.code == 2
    assert message.format(site) in capsys.readouterr().err
