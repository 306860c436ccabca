import base64

import pytest

from reelwise.llm import cli, jobs
from reelwise.llm.token_shards import read_layout, read_sequences
from tests.support import collect_sorted


def test_help_lists_all_jobs(capsys):
    with pytest.raises(SystemExit):
        cli.main(["--help"])
    help_text = capsys.readouterr().out
    assert all(job.__name__ in help_text for job in cli.JOBS)


def test_writes_result_and_refuses_to_overwrite(spark, small_dir, tmp_path):
    arguments = ["licence_scan", small_dir, f"{tmp_path}/result"]
    cli.main(arguments)
    with pytest.raises(FileExistsError):
        cli.main(arguments)
    assert collect_sorted(spark.read.parquet(arguments[-1])) == collect_sorted(
        jobs.licence_scan(spark, small_dir)
    )


def test_writes_shards_to_output_folder(spark, small_dir, tmp_path):
    folder = f"{tmp_path}/result"
    cli.main(["training_shards", small_dir, folder])
    assert (
        read_sequences(spark, folder).count()
        == read_layout(spark, folder).sequences
        > 0
    )


def test_shuffle_key_only_changes_sequence_order_with_custom_vocabulary(
    spark, small_dir, tmp_path
):
    # Synthetic vocabulary with one token per byte.
    vocab_path = tmp_path / "bytes.tiktoken"
    lines = (
        f"{base64.b64encode(bytes([rank])).decode()} {rank}" for rank in range(256)
    )
    vocab_path.write_text("\n".join(lines))
    orderings = []
    for key in ("first", "second"):
        folder = f"{tmp_path}/{key}"
        options = ["--key", key, "--vocabulary", str(vocab_path)]
        cli.main(["training_shards", small_dir, folder, *options])
        layout = read_layout(spark, folder)
        assert (layout.key, layout.end_id) == (key, 256)
        index = collect_sorted(spark.read.parquet(f"{folder}/index"), "slot", "sha256")
        orderings.append([digest for _, digest in index])
    assert orderings[0] != orderings[1] and sorted(orderings[0]) == sorted(orderings[1])
