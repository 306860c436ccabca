import hashlib

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from reelwise.llm.feistel import permute
from reelwise.llm.token_shards import read_layout, read_sequences, write_training_shards
from reelwise.llm.tokenizer import BatchEncoder, Vocabulary
from tests.llm.support import (
    make_documents_df,
    sort_rows,
    random_text,
    make_edge_case_documents,
    with_conflicting_columns,
)

SIZES = {"sequence_length": 64, "shard_sequences": 50, "stream_bytes": 5_000}


@pytest.fixture(scope="module")
def vocabulary():
    return Vocabulary.load()


@pytest.fixture(scope="module")
def encoders(vocabulary):
    return BatchEncoder(vocabulary), vocabulary.encoding()


def read_shard_bytes(output_dir):
    paths = {
        int(path.parent.name[6:]): path
        for path in output_dir.glob("shards/shard=*/part-*")
    }
    return [paths[shard].read_bytes() for shard in range(len(paths))]


@pytest.mark.parametrize("size", [1, 2, 3, 16, 17, 1_000, 65_537])
def test_permutation_is_bijective_and_inverse_restores_order(size):
    slots = permute(np.arange(size), size, "key")
    assert sorted(slots) == list(range(size))
    assert permute(slots, size, "key", inverse=True).tolist() == list(range(size))


def test_different_keys_produce_uncorrelated_permutations():
    values = np.arange(20_000)
    permutations = [values, *(permute(values, len(values), key) for key in "ab")]
    assert np.abs(np.corrcoef(permutations) - np.eye(3)).max() < 0.03


@settings(deadline=None, max_examples=300)
@given(
    st.lists(
        st.text(" \n\t  'stl1.é\U0001f600\x1c", max_size=25), min_size=1, max_size=4
    )
)
def test_per_word_encoding_matches_whole_text_encoding(encoders, texts):
    batch_encoder, reference_encoder = encoders
    token_ids, offsets = batch_encoder.encode(pa.array(texts))
    expected = [
        [*reference_encoder.encode_ordinary(text), reference_encoder.n_vocab]
        for text in texts
    ]
    assert [
        tokens.tolist() for tokens in np.split(token_ids, offsets[1:-1])
    ] == expected


def test_shards_decode_to_original_documents(spark, vocabulary, tmp_path):
    rows = (
        [(n, random_text(n, n)) for n in range(60)]
        + make_edge_case_documents()
        + [(99, "<|endoftext|>")]
    )
    docs = with_conflicting_columns(make_documents_df(spark, rows))
    output_dir = tmp_path / "out"
    index = write_training_shards(
        docs, str(output_dir), vocabulary, "k", 256, 500, 200_000
    ).collect()
    layout = read_layout(spark, str(output_dir))
    shards = read_shard_bytes(output_dir)
    assert {len(shard) for shard in shards[:-1]} == {500 * 257 * 2}
    assert (
        sum(map(len, shards))
        == len(index) * layout.stride
        == layout.sequences * layout.stride
    )

    decoded = []
    token_buffer = []
    encoding = vocabulary.encoding()
    slots = permute(np.arange(len(index)), len(index), "k")
    for slot, row in zip(slots, sorted(index, key=lambda row: row.sequence_id)):
        assert (row.slot, row.shard, row.byte_offset) == (slot, *layout.locate(slot))
        token_ids = np.frombuffer(shards[row.shard], "<u2", 256, row.byte_offset)
        assert hashlib.sha256(token_ids).hexdigest() == row.sha256
        assert set(token_ids[row.n_tokens :]) <= {layout.end_id}
        doc_ids = iter(row.doc_ids)
        for token in token_ids[: row.n_tokens].tolist():
            if token == layout.end_id:
                decoded.append((next(doc_ids), encoding.decode(token_buffer)))
                token_buffer = []
            else:
                token_buffer.append(token)
        assert len(list(doc_ids)) == bool(token_buffer)
    assert sort_rows(decoded) == sort_rows(row for row in rows if row[1])


def test_shards_are_deterministic_per_key_and_reads_resume_from_offset(
    spark, vocabulary, tmp_path
):
    rows = [(n % 90, random_text(30, n % 90)) for n in range(100)]
    inputs = {
        "first": (make_documents_df(spark, rows), "a"),
        "again": (make_documents_df(spark, rows[::-1]).repartition(7), "a"),
        "other": (make_documents_df(spark, rows), "b"),
    }
    for name, (docs, key) in inputs.items():
        write_training_shards(
            docs, str(tmp_path / name), vocabulary, key, **SIZES, waves=2
        )
    first_bytes, rerun_bytes, other_key_bytes = (
        b"".join(read_shard_bytes(tmp_path / name)) for name in inputs
    )
    assert first_bytes == rerun_bytes != other_key_bytes and len(first_bytes) == len(
        other_key_bytes
    )
    records = np.frombuffer(first_bytes, "<u2").reshape(-1, 65)[:, :64].tolist()
    resumed = sorted(read_sequences(spark, str(tmp_path / "first"), 73).collect())
    assert resumed == list(enumerate(records))[73:] != []


def test_heavily_duplicated_row_is_distributed_across_streams(
    spark, vocabulary, tmp_path
):
    rows = [(n, random_text(10, n)) for n in range(1, 501)]
    rows += [(0, random_text(10, "hot"))] * 1_003 + [
        (None, random_text(900, "long"))
    ] * 2
    inputs = {
        "first": make_documents_df(spark, rows),
        "again": make_documents_df(spark, rows[::-1]).repartition(5),
    }
    for name, docs in inputs.items():
        index = write_training_shards(
            docs, str(tmp_path / name), vocabulary, **SIZES, waves=1
        )
    assert read_shard_bytes(tmp_path / "first") == read_shard_bytes(tmp_path / "again")

    records = np.frombuffer(
        b"".join(read_shard_bytes(tmp_path / "again")), "<u2"
    ).reshape(-1, 65)
    sequences = index.orderBy("sequence_id").collect()
    token_ids = np.concatenate([records[row.slot, : row.n_tokens] for row in sequences])
    tokenized_docs = np.split(
        token_ids, np.flatnonzero(token_ids == vocabulary.end_id)[:-1] + 1
    )
    decoded = vocabulary.encoding().decode_batch(
        [tokens[:-1].tolist() for tokens in tokenized_docs]
    )
    assert sorted(decoded) == sorted(text for _, text in rows)
    # Only the last sequence of a stream can be shorter than the sequence length.
    stream_ends = [row.sequence_id for row in sequences if row.n_tokens < 64]
    assert np.diff([-1, *stream_ends, len(sequences) - 1]).max() < len(sequences) / 4


def test_handles_wide_token_ids_empty_input_and_existing_output_dir(spark, tmp_path):
    wide_vocabulary = Vocabulary(
        {bytes([value]): 70_000 + value for value in range(256)}
    )
    docs = make_documents_df(spark, [(1, "ab")])
    write_training_shards(docs, f"{tmp_path}/wide", wide_vocabulary, sequence_length=4)
    expected = [(0, [70_097, 70_098, 70_256, 70_256])]
    assert read_sequences(spark, f"{tmp_path}/wide").collect() == expected
    assert write_training_shards(
        make_documents_df(spark, []), f"{tmp_path}/none", wide_vocabulary
    ).isEmpty()
    assert read_sequences(spark, f"{tmp_path}/none").isEmpty()
    with pytest.raises(FileExistsError):
        write_training_shards(
            make_documents_df(spark, []), f"{tmp_path}/wide", wide_vocabulary
        )
