"""Write a corpus as shards of token ids in training order.

Documents are packed into fixed-length sequences, and a keyed permutation assigns each sequence a
global slot. Each shard stores a range of slots as a flat file of fixed-stride records, so a trainer
can read sequentially and resume from just a slot number. The output directory contains:

- ``shards/shard=N/``: one file of records. Each record holds a sequence's little-endian token ids,
  followed by a zero id as a separator;
- ``index/``: a Parquet table with one row per sequence;
- ``layout/``: the `ShardLayout` as JSON, written last as a completion marker.

All files use Spark's built-in writers, so any supported file system works and task retries are
safe.
"""

import hashlib
import json
from collections.abc import Iterator
from dataclasses import asdict, dataclass
from functools import partial
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    ceil,
    col,
    count,
    explode,
    least,
    lit,
    make_valid_utf8,
    octet_length,
    pmod,
    row_number,
    xxhash64,
)

from reelwise.llm.arrays import (
    to_struct_array,
    batched_udf,
    sizes_to_offsets,
    split_into_chunks,
    run_start_mask,
)
from reelwise.llm.documents import select_keyed_texts
from reelwise.llm.feistel import permute
from reelwise.llm.staging import releasing_shuffles, stage_to_parquet
from reelwise.llm.tokenizer import BatchEncoder, Vocabulary
from reelwise.operators.joins import lookup_join
from reelwise.operators.tiling import tiled_join
from reelwise.sources import files
from reelwise.sources.workspace import scratch_scope

DEFAULT_SHUFFLE_KEY = "epoch-0"

# Caps the stream offset table at 8 MB. At this limit, streams grow in size instead of in number.
_MAX_STREAMS = 2**20

_PACKED_SCHEMA = "stream long, number long, n_tokens long, doc_ids array<long>, sha256 string, ids binary"


@dataclass(frozen=True)
class ShardLayout:
    """Metadata needed to locate any slot in the shard files."""

    sequences: int
    sequence_length: int
    shard_sequences: int
    token_bytes: int
    end_id: int
    key: str

    @property
    def stride(self) -> int:
        """The record size in bytes, including the separator."""
        return (self.sequence_length + 1) * self.token_bytes

    @property
    def shards(self) -> int:
        """The number of shards. Only the last shard may be partially filled."""
        return -(-self.sequences // self.shard_sequences)

    def locate(self, slot):
        """Return the shard and byte offset for a slot or an array of slots."""
        return slot // self.shard_sequences, slot % self.shard_sequences * self.stride


def write_training_shards(
    docs: DataFrame,
    path: str,
    vocabulary: Vocabulary,
    key: str = DEFAULT_SHUFFLE_KEY,
    sequence_length: int = 2_048,
    shard_sequences: int = 4_096,
    stream_bytes: int = 2 * 2**20,
    waves: int = 4,
) -> DataFrame:
    """Write training shards to ``path``, which must not exist, and return their index.

    Documents are hash-partitioned into streams of about ``stream_bytes`` of text. Each stream is
    split into sequences, and the last is padded with end-of-document ids. The output bytes depend
    on the rows and arguments, not on row order or partitioning. Shards are written in ``waves``
    batches, so shuffle files hold only that fraction of the tokens at a time.

    The index contains ``slot``, ``shard``, ``byte_offset``, the pre-permutation ``sequence_id``,
    ``n_tokens`` excluding padding, the ordered ``doc_ids``, and the ``sha256`` of the token ids.

    Null and empty texts are skipped, and long texts span multiple sequences. Duplicate rows are all
    written, at separate positions across as many streams as their copies would fill. Null ids are
    preserved in ``doc_ids``. Other columns are ignored, and empty input produces a layout with no
    shards.
    """
    if min(sequence_length, shard_sequences, stream_bytes, waves) < 1:
        raise ValueError("All sizes must be at least 1.")
    spark = docs.sparkSession
    files.require_absent(spark, path)
    with scratch_scope(spark):
        pack = partial(_pack_streams, vocabulary, sequence_length)
        packed = stage_to_parquet(
            _partition_into_streams(docs, stream_bytes).mapInArrow(pack, _PACKED_SCHEMA)
        )
        stream_offsets = _compute_stream_offsets(packed)
        sizes = (
            int(stream_offsets[-1]),
            sequence_length,
            shard_sequences,
            vocabulary.dtype.itemsize,
        )
        layout = ShardLayout(*sizes, vocabulary.end_id, key)
        sequences = packed.withColumn(
            "place", _assign_slots(stream_offsets, layout)
        ).select("place.*", "n_tokens", "doc_ids", "sha256", "ids")
        shards_per_wave = max(-(-layout.shards // waves), 1)
        for first_shard in range(0, layout.shards, shards_per_wave):
            _write_wave(
                sequences,
                range(layout.shards)[first_shard : first_shard + shards_per_wave],
                layout,
                path,
            )
        index = stage_to_parquet(sequences.drop("ids"), f"{path}/index")
    spark.range(1, numPartitions=1).select(lit(json.dumps(asdict(layout)))).write.text(
        f"{path}/layout"
    )
    return index


def read_layout(spark: SparkSession, path: str) -> ShardLayout:
    """Read the shard layout from a completed output directory."""
    files.require_present(spark, f"{path}/layout")
    return ShardLayout(**json.loads(spark.read.text(f"{path}/layout").first().value))


def read_sequences(spark: SparkSession, path: str, first_slot: int = 0) -> DataFrame:
    """Read ``slot`` and ``token_ids`` starting at ``first_slot``, pruning earlier shards."""
    layout = read_layout(spark, path)
    schema = "slot long, token_ids array<long>"
    if first_slot >= layout.sequences:
        return spark.createDataFrame([], schema)

    def decode_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for shard, content in zip(batch["shard"].to_pylist(), batch["content"]):
                token_ids = np.frombuffer(
                    content.as_buffer(), f"<u{layout.token_bytes}"
                )
                sequences = token_ids.reshape(-1, layout.sequence_length + 1)[
                    :, :-1
                ].astype(np.int64)
                slots = shard * layout.shard_sequences + np.arange(len(sequences))
                yield pa.record_batch({"slot": slots, "token_ids": list(sequences)})

    shards = spark.read.format("binaryFile").load(f"{path}/shards")
    remaining_shards = shards.filter(
        col("shard") >= layout.locate(first_slot)[0]
    ).select("shard", "content")
    return remaining_shards.mapInArrow(decode_shards, schema).filter(
        col("slot") >= first_slot
    )


def _partition_into_streams(docs: DataFrame, stream_bytes: int) -> DataFrame:
    """Hash-partition texts into streams and sort them in a deterministic, content-based order."""
    texts = select_keyed_texts(docs).filter(col("text") != "")
    doc_sizes = texts.groupBy("doc").agg(
        count("*").alias("copies"), F.sum(octet_length("text")).alias("bytes")
    )
    salt_counts = doc_sizes.withColumn(
        "shares", least("copies", ceil(col("bytes") / stream_bytes))
    )
    total_bytes, max_salts = (
        salt_counts.agg(F.sum("bytes"), F.max("shares")).fillna(1).first()
    )
    n_streams = min(-(-total_bytes // stream_bytes), _MAX_STREAMS)

    salted = texts.selectExpr("*", "0L AS share", "1 AS repeats")
    if max_salts > 1:
        skewed_keys = stage_to_parquet(salt_counts.filter("shares > 1"))
        non_skewed = lookup_join(salted, skewed_keys.select("doc"), "doc", "left_anti")
        salted = non_skewed.unionByName(_split_skewed_rows(texts, skewed_keys))
    base_stream = pmod(xxhash64("doc"), lit(n_streams))
    copy_number = row_number().over(Window.partitionBy("stream", "doc").orderBy("doc"))
    return (
        salted.select(
            "doc",
            "text",
            "repeats",
            ((base_stream + col("share")) % n_streams).alias("stream"),
        )
        .repartition("stream")
        .select("*", explode(array_repeat(lit(0), "repeats")))
        .withColumn("copy", copy_number)
        .sortWithinPartitions("stream", xxhash64("doc", "copy"), "doc")
        .select("stream", "doc.doc_id", make_valid_utf8("text").alias("text"))
    )


def _split_skewed_rows(texts: DataFrame, skewed_keys: DataFrame) -> DataFrame:
    """Salt documents whose duplicates would exceed the size of one stream.

    Returns one row per document and salt (``share``), with copies split evenly as ``repeats``.
    """
    distinct_texts = stage_to_parquet(
        lookup_join(
            texts, skewed_keys.select("doc"), "doc", "left_semi"
        ).dropDuplicates(["doc"])
    )
    salted_keys = skewed_keys.selectExpr(
        "*", "explode(sequence(0L, shares - 1)) AS share"
    ).selectExpr("doc", "share", "int((copies + share) div shares) AS repeats")
    return tiled_join(salted_keys, distinct_texts, ["doc"])


def _pack_streams(
    vocabulary: Vocabulary, length: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    encoder = BatchEncoder(vocabulary)
    end_id = vocabulary.end_id
    empty_ids = np.zeros(0, vocabulary.dtype)
    for stream, chunks in groupby(
        _iter_stream_chunks(batches), key=lambda chunk: chunk["stream"][0].as_py()
    ):
        token_ids = empty_ids
        doc_ids = []
        sequence_offset = 0
        for chunk in chunks:
            token_ids = np.concatenate((token_ids, encoder.encode(chunk["text"])[0]))
            doc_ids += chunk["doc_id"].to_pylist()
            ready_ids, token_ids = np.split(
                token_ids, [len(token_ids) - len(token_ids) % length]
            )
            if len(ready_ids):
                yield _split_into_sequences(
                    stream, sequence_offset, ready_ids, doc_ids, length, end_id
                )
                doc_ids = doc_ids[np.count_nonzero(ready_ids == end_id) :]
                sequence_offset += len(ready_ids) // length
        if len(token_ids):
            yield _split_into_sequences(
                stream, sequence_offset, token_ids, doc_ids, length, end_id
            )


def _iter_stream_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield size-limited chunks that do not cross stream boundaries."""
    for batch in batches:
        boundaries = [
            *np.flatnonzero(run_start_mask(batch["stream"].to_numpy())),
            len(batch),
        ]
        for start, end in zip(boundaries, boundaries[1:]):
            yield from split_into_chunks(batch[start:end], max_bytes=4 * 2**20)


def _split_into_sequences(
    stream: int,
    sequence_offset: int,
    token_ids: np.ndarray,
    doc_ids: list,
    length: int,
    end_id: int,
) -> pa.RecordBatch:
    """Split tokens into padded, fixed-length sequences numbered from ``sequence_offset``.

    The first token must belong to the first document in ``doc_ids``.
    """
    starts = np.arange(0, len(token_ids), length)
    token_counts = np.minimum(len(token_ids) - starts, length)
    first_doc_idx, last_doc_idx = np.searchsorted(
        np.flatnonzero(token_ids == end_id), (starts, starts + token_counts - 1)
    )
    sequences = np.pad(
        token_ids, (0, -len(token_ids) % length), constant_values=end_id
    ).reshape(-1, length)
    sequence_doc_ids = [
        doc_ids[low : high + 1] for low, high in zip(first_doc_idx, last_doc_idx)
    ]
    return pa.record_batch(
        {
            "stream": np.full(len(sequences), stream),
            "number": sequence_offset + np.arange(len(sequences)),
            "n_tokens": token_counts,
            "doc_ids": pa.array(sequence_doc_ids, pa.list_(pa.int64())),
            "sha256": [hashlib.sha256(sequence).hexdigest() for sequence in sequences],
            "ids": [sequence.tobytes() for sequence in sequences],
        }
    )


def _compute_stream_offsets(packed: DataFrame) -> np.ndarray:
    """Return each stream's starting sequence id, followed by the total sequence count."""
    stream_counts = packed.groupBy("stream").count().toArrow()
    return sizes_to_offsets(
        np.bincount(
            stream_counts["stream"].to_numpy(), stream_counts["count"].to_numpy()
        )
    )


def _assign_slots(stream_offsets: np.ndarray, layout: ShardLayout) -> Column:
    def compute_slots(streams: pa.Array, sequence_numbers: pa.Array) -> pa.Array:
        sequence_ids = stream_offsets[streams.to_numpy()] + sequence_numbers.to_numpy()
        slots = permute(sequence_ids, layout.sequences, layout.key)
        shards, byte_offsets = layout.locate(slots)
        return to_struct_array(
            slot=slots, shard=shards, byte_offset=byte_offsets, sequence_id=sequence_ids
        )

    schema = "slot long, shard long, byte_offset long, sequence_id long"
    return batched_udf(compute_slots, schema)("stream", "number")


def _write_wave(
    sequences: DataFrame, shards: range, layout: ShardLayout, path: str
) -> None:
    """Write a range of shards, using one partition per shard.

    Slots are contiguous, so the range partitions are balanced and need no sampling.
    """
    records = (
        sequences.filter(col("shard").between(shards[0], shards[-1]))
        .repartitionById(len(shards), (col("shard") - shards[0]).cast("int"))
        .sortWithinPartitions("shard", "slot")
        .select("shard", col("ids").cast("string"))
    )
    # The text writer preserves a string's raw bytes but requires a line separator.
    writer = records.write.mode("append").partitionBy("shard")
    with releasing_shuffles(sequences.sparkSession):
        writer.text(
            f"{path}/shards", compression="none", lineSep="\0" * layout.token_bytes
        )
