"""Command-line interface."""

import argparse
import inspect
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from reelwise.incremental.deliveries import BatchNameError
from reelwise.operators import leaderboards, recommender
from reelwise.plans import (
    archive,
    csv_reports,
    genres,
    graphs,
    ingest,
    learning,
    movie_pairs,
    recommendations,
    refresh,
    streams,
)
from reelwise.session import build_session
from reelwise.sources import files, reports
from reelwise.sources.csv_files import RejectedLinesError
from reelwise.sources.tables import overwrite_table
from reelwise.sources.workspace import output_folder, scratch_folder, scratch_scope

_JOB_MODULES = [
    csv_reports,
    ingest,
    genres,
    archive,
    movie_pairs,
    recommendations,
    graphs,
    learning,
    refresh,
    streams,
]

# Options of the run command that are passed to the job as keyword arguments of the same name.
_JOB_OPTIONS = ["output_dir", "model_dir", "batch", "interval", "strict"]


def main(argv: Sequence[str] | None = None) -> None:
    """Run a command. Exit with a message and status 2 on invalid arguments or missing inputs."""
    parser = _build_parser()
    arguments = parser.parse_args(argv)
    if arguments.command == "jobs":
        for name, job in get_table_jobs().items():
            print(f"{name}: {inspect.getdoc(job).splitlines()[0]}")
        return
    if arguments.command == "run":
        parameters = inspect.signature(get_table_jobs()[arguments.job]).parameters
        for option in _get_job_options(arguments).keys() - parameters.keys():
            parser.error(f"{arguments.job} does not take --{option.replace('_', '-')}")

    spark = build_session(f"reelwise {arguments.command}")
    try:
        with scratch_scope(spark):
            arguments.action(spark, arguments)
    except (
        FileNotFoundError,
        FileExistsError,
        RejectedLinesError,
        BatchNameError,
    ) as error:
        parser.exit(2, f"{parser.prog}: error: {error}\n")


def get_table_jobs() -> dict[str, Callable[..., DataFrame]]:
    """Return the jobs that run on a directory of Parquet tables, keyed by name."""
    return {
        name: function
        for module in _JOB_MODULES
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
        and "data_dir" in inspect.signature(function).parameters
    }


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        "reelwise", description="Ratings analytics on Spark."
    )
    subparsers = parser.add_subparsers(dest="command", required=True)

    board_cmd = subparsers.add_parser(
        "leaderboard", help="report each genre's most active users"
    )
    board_cmd.add_argument(
        "ratings_file", help="CSV lines of user, movie, rating, time"
    )
    board_cmd.add_argument("movies_file", help="CSV lines of id, title, genres")
    board_cmd.add_argument("output_dir", help="a new folder for the report")
    board_cmd.add_argument(
        "--board", choices=leaderboards.BOARD_METRICS, default="total"
    )
    board_cmd.add_argument("--top", type=_length, default=leaderboards.DEFAULT_TOP_K)
    board_cmd.set_defaults(action=_leaderboard)

    rec_cmd = subparsers.add_parser("recommend", help="recommend movies to one person")
    rec_cmd.add_argument("csv_dir", help="the folder with ratings.csv and movies.csv")
    rec_cmd.add_argument(
        "personal_file", help="the person's ratings, laid out like ratings.csv"
    )
    rec_cmd.add_argument(
        "--output-dir", help="a new folder for the report, which is also printed"
    )
    rec_cmd.add_argument("--top", type=_length, default=recommender.DEFAULT_TOP_N)
    rec_cmd.add_argument(
        "--neighbours", type=_length, help="score from this many similar movies"
    )
    rec_cmd.add_argument(
        "--opening-pairs-only", action="store_true", help="use the legacy model"
    )
    rec_cmd.add_argument(
        "--unicode", action="store_true", help="keep titles' non-ASCII characters"
    )
    rec_cmd.set_defaults(action=_recommend)

    import_cmd = subparsers.add_parser(
        "import", help="turn CSV files into a folder of Parquet tables"
    )
    import_cmd.add_argument(
        "csv_dir", help="the folder with ratings.csv and movies.csv"
    )
    import_cmd.add_argument("output_dir", help="a new data folder")
    import_cmd.add_argument(
        "--profiles-file", help="personal ratings, laid out like ratings.csv"
    )
    import_cmd.set_defaults(action=_import)

    watch_cmd = subparsers.add_parser(
        "watch", help="load rating CSV files as they land in a folder"
    )
    watch_cmd.add_argument("landing_dir")
    watch_cmd.add_argument(
        "output_dir", help="for the tables and the progress; reuse it to resume"
    )
    watch_cmd.add_argument("--interval", help="keep running, such as every '1 minute'")
    watch_cmd.set_defaults(action=_watch)

    run_cmd = subparsers.add_parser(
        "run", help="run a job on a folder of Parquet tables"
    )
    run_cmd.add_argument(
        "job", choices=get_table_jobs(), metavar="job", help="see the jobs command"
    )
    run_cmd.add_argument("data_dir")
    run_cmd.add_argument(
        "--output-dir", help="where a job that stores tables or state keeps them"
    )
    run_cmd.add_argument(
        "--result-dir", help="store the returned rows here instead of showing some"
    )
    run_cmd.add_argument(
        "--model-dir", help="recommend: use the model that item_cosine stored here"
    )
    run_cmd.add_argument(
        "--batch", help="refresh jobs: a name for the data being merged"
    )
    run_cmd.add_argument(
        "--interval", help="streaming jobs: keep running, such as every '1 minute'"
    )
    run_cmd.set_defaults(action=_run)

    for command in (board_cmd, rec_cmd, import_cmd, run_cmd):
        command.add_argument(
            "--strict", action="store_true", help="fail on a malformed line"
        )
    subparsers.add_parser("jobs", help="list the jobs of the run command")
    return parser


def _length(text: str) -> int:
    if not text.isdecimal() or int(text) < 1:
        raise argparse.ArgumentTypeError(f"{text!r} is not a positive whole number")
    return int(text)


def _get_job_options(arguments: argparse.Namespace) -> dict[str, object]:
    return {name: value for name in _JOB_OPTIONS if (value := getattr(arguments, name))}


def _leaderboard(spark: SparkSession, arguments: argparse.Namespace) -> None:
    csv_reports.leaderboard_from_files(
        spark,
        arguments.ratings_file,
        arguments.movies_file,
        arguments.output_dir,
        board=arguments.board,
        k=arguments.top,
        strict=arguments.strict,
    )


def _recommend(spark: SparkSession, arguments: argparse.Namespace) -> None:
    report = csv_reports.recommendations_from_files(
        spark,
        arguments.csv_dir,
        arguments.personal_file,
        arguments.output_dir or scratch_folder(spark),
        n=arguments.top,
        k=arguments.neighbours,
        opening_pairs_only=arguments.opening_pairs_only,
        plain_ascii=not arguments.unicode,
        strict=arguments.strict,
    )
    print(reports.RECOMMENDATION_HEADING)
    for row in report.orderBy("rank").take(arguments.top):
        print(row.line)


def _import(spark: SparkSession, arguments: argparse.Namespace) -> None:
    ingest.import_files(
        spark,
        arguments.csv_dir,
        arguments.output_dir,
        arguments.profiles_file,
        arguments.strict,
    )


def _watch(spark: SparkSession, arguments: argparse.Namespace) -> None:
    files.require_present(spark, arguments.landing_dir)
    ingest_log = streams.load_landing_folder(
        spark, arguments.landing_dir, arguments.output_dir, arguments.interval
    )
    ingest_log.show()


def _run(spark: SparkSession, arguments: argparse.Namespace) -> None:
    files.require_present(spark, arguments.data_dir)
    job = get_table_jobs()[arguments.job]
    options = _get_job_options(arguments)
    if "output_dir" in inspect.signature(job).parameters:
        options["output_dir"] = output_folder(
            spark, arguments.output_dir, arguments.job
        )
        print(f"Output folder: {options['output_dir']}")
    result = job(spark, arguments.data_dir, **options)
    if arguments.result_dir:
        overwrite_table(result, arguments.result_dir)
    else:
        result.show()
