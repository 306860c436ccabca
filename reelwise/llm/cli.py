"""Run one corpus job on a data folder, and store its result."""

import argparse
from collections.abc import Sequence

from reelwise.llm import jobs
from reelwise.llm.staging import stage_to_parquet
from reelwise.llm.token_shards import DEFAULT_SHUFFLE_KEY
from reelwise.session import build_session
from reelwise.sources import files
from reelwise.sources.workspace import scratch_scope

JOBS = [
    jobs.language_id,
    jobs.licence_scan,
    jobs.ngram_jaccard_join,
    jobs.substring_dedup,
    jobs.line_dedup,
    jobs.embedding_dedup,
    jobs.benchmark_decontamination,
    jobs.soft_domain_mixing,
    jobs.chat_formatting,
    jobs.training_shards,
]


def main(argv: Sequence[str] | None = None) -> None:
    """Run the selected job and write its output as Parquet, or as training shards with an index."""
    arguments = _build_parser().parse_args(argv)
    spark = build_session(f"reelwise-{arguments.job.__name__}")
    files.require_absent(spark, arguments.result_dir)
    with scratch_scope(spark):
        if arguments.job is jobs.training_shards:
            result = arguments.job(
                spark,
                arguments.data_dir,
                arguments.result_dir,
                arguments.vocabulary,
                arguments.key,
            )
        else:
            result = stage_to_parquet(
                arguments.job(spark, arguments.data_dir), arguments.result_dir
            )
    print(f"Stored {result.count():,} rows in {arguments.result_dir}")


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="reelwise.llm", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="job")
    for job in JOBS:
        command = subparsers.add_parser(
            job.__name__, help=job.__doc__.replace("%", "%%")
        )
        command.add_argument(
            "data_dir", help="the folder with the corpus's Parquet tables"
        )
        command.add_argument("result_dir", help="a folder that does not exist yet")
        if job is jobs.training_shards:
            command.add_argument(
                "--key", default=DEFAULT_SHUFFLE_KEY, help="decides the training order"
            )
            command.add_argument("--vocabulary", help="a .tiktoken rank file")
        command.set_defaults(job=job)
    return parser
