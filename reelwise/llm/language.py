"""Language identification with string kernels (Ionescu et al., EMNLP 2014).

The blended-spectrum presence kernel counts the character n-grams, up to a maximum length, that
two texts share, normalised so that self-similarity is 1. One-versus-rest kernel ridge regression
is fitted in the span of a few landmark texts (the Nystroem method). The normal equations are
aggregated across the cluster, and scoring is one matrix product per batch, with no shuffle.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    broadcast,
    col,
    make_valid_utf8,
    struct,
    when,
    xxhash64,
)

from reelwise.llm.arrays import to_struct_array, batched_udf, split_into_chunks
from reelwise.llm.documents import text_column
from reelwise.llm.sampling import bottom_k_sample
from reelwise.llm.staging import stage_to_parquet
from reelwise.llm.words import code_points
from reelwise.sources.workspace import scratch_scope

UNDETERMINED = "und"

_BIN_BITS = 16
_TEXTS_PER_BATCH = 128
_CHARACTERS_PER_BATCH = 2**16
# Each training task returns one matrix with a row per landmark.
_TRAINING_TASKS = 8


@dataclass(frozen=True)
class LanguageModel:
    """Per-language ``weights`` over the n-gram hash ``bins`` that occur in the landmarks."""

    languages: list[str]
    longest_gram: int
    bins: np.ndarray
    weights: np.ndarray

    def predict(self, texts: pa.Array) -> pa.StructArray:
        """Return each text's top language and its score. Null texts are undetermined."""
        raw_scores = _kernel_products(texts, self.longest_gram, self.bins, self.weights)
        is_scorable = texts.is_valid().to_numpy(zero_copy_only=False) & bool(
            self.languages
        )
        labels = np.full(len(texts), UNDETERMINED, object)
        scores = np.zeros(len(texts))
        if is_scorable.any():
            labels[is_scorable] = np.array(self.languages, object)[
                raw_scores[is_scorable].argmax(axis=1)
            ]
            scores[is_scorable] = np.clip(
                raw_scores[is_scorable].max(axis=1), 0, 1
            ).round(6)
        return to_struct_array(lang_pred=pa.array(labels, pa.string()), score=scores)


def fit_language_model(
    labelled_docs: DataFrame,
    texts_per_language: int = 1_000,
    max_landmarks: int = 512,
    max_ngram: int = 3,
    ridge: float = 0.01,
) -> LanguageModel:
    """Fit on ``text`` and ``lang``, sampling up to ``texts_per_language`` full texts per language.

    Sampling is by text hash, so it does not depend on row order or any other column. Landmarks are
    split evenly across languages, so the number of languages must not exceed ``max_landmarks``.
    Rows without a label or without any letters are ignored, and duplicate rows count once. If no
    usable rows remain, the model is empty.
    """
    with scratch_scope(labelled_docs.sparkSession):
        examples = labelled_docs.select(
            col("lang").cast("string"), _text_if_has_letter()
        ).dropna()
        examples = examples.withColumn("draw", xxhash64("text"))
        sample_keys = bottom_k_sample(
            examples.select("lang", "draw"), "lang", texts_per_language
        )
        language_rows = (
            sample_keys.filter("rank = 1").limit(max_landmarks + 1).collect()
        )
        languages = sorted(row.lang for row in language_rows)
        if len(languages) > max_landmarks:
            raise ValueError(
                f"There are more languages than the {max_landmarks} landmarks."
            )
        if not languages:
            return LanguageModel([], max_ngram, np.zeros(0, np.int64), np.zeros((0, 0)))

        # The check above limits this broadcast to max_landmarks * texts_per_language small rows.
        sample = examples.join(broadcast(sample_keys), ["lang", "draw"])
        sample = stage_to_parquet(sample.dropDuplicates(["lang", "draw"]))
        is_landmark = col("rank") <= max_landmarks // len(languages)
        bins, basis = _landmark_basis(sample.filter(is_landmark), max_ngram)
        gram, moments = _normal_equations(sample, languages, max_ngram, bins, basis)
        coefficients = np.linalg.lstsq(
            gram + ridge * basis.T @ basis, moments, rcond=1e-12
        )[0]
        return LanguageModel(languages, max_ngram, bins, basis @ coefficients)


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Return ``doc_id``, ``lang_pred`` and a ``score`` in [0, 1] per row, using only its text.

    The score is the highest regression output, which is low for texts unlike any landmark. A text
    that is null or has no letters gets ``und`` with score 0, as does every text if the model is
    empty. Long texts are not truncated, and ties are broken by language name. Null ids and
    duplicate rows are preserved, other columns are ignored, and empty input gives an empty result.
    """
    return docs.select("doc_id", _prediction_column(model)).select(
        "doc_id", "prediction.*"
    )


def filter_by_language_score(
    docs: DataFrame, model: LanguageModel, min_score: float = 0.3
) -> DataFrame:
    """Keep rows whose detected language scores at least ``min_score``, with columns unchanged."""
    scored = docs.select(struct("*").alias("row"), _prediction_column(model))
    is_identified = col("prediction.lang_pred") != UNDETERMINED
    return scored.filter(is_identified & (col("prediction.score") >= min_score)).select(
        "row.*"
    )


def _prediction_column(model: LanguageModel) -> Column:
    predict = batched_udf(
        model.predict, "lang_pred string, score double", _TEXTS_PER_BATCH
    )
    return predict(_text_if_has_letter()).alias("prediction")


def _text_if_has_letter() -> Column:
    """Return the text if it contains a letter, otherwise null."""
    return when(text_column().rlike(r"\p{L}"), make_valid_utf8(text_column())).alias(
        "text"
    )


def _landmark_basis(
    landmarks: DataFrame, max_ngram: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the landmarks' hash bins and a matrix with one unit-norm column per landmark."""

    def encode_bitmaps(texts: pa.Array) -> pa.Array:
        return pa.array(
            map(bytes, np.packbits(_ngram_presence(texts, max_ngram), axis=1))
        )

    bitmap = batched_udf(encode_bitmaps, "binary", _TEXTS_PER_BATCH)("text").alias(
        "bitmap"
    )
    rows = sorted(landmarks.select("lang", "rank", bitmap).collect())
    presence = np.stack(
        [np.unpackbits(np.frombuffer(row.bitmap, np.uint8)) for row in rows]
    )
    bins = np.flatnonzero(presence.any(axis=0))
    return bins, presence[:, bins].T / np.sqrt(presence.sum(axis=1))


def _normal_equations(
    sample: DataFrame,
    languages: list[str],
    max_ngram: int,
    bins: np.ndarray,
    basis: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Compute K'K and K'Y for the text-landmark kernel matrix K and one-hot language labels Y."""
    n_landmarks = basis.shape[1]
    bitmaps = np.packbits(basis > 0, axis=1)
    scales = basis.max(axis=0)

    def compute_partial_sums(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        unpacked_basis = np.unpackbits(bitmaps, axis=1, count=n_landmarks) * scales
        sums = np.zeros((n_landmarks, n_landmarks + len(languages)))
        for batch in batches:
            for chunk in split_into_chunks(batch, _TEXTS_PER_BATCH):
                kernels = _kernel_products(
                    chunk["text"], max_ngram, bins, unpacked_basis
                )
                one_hot = np.array(chunk["lang"].to_pylist())[:, None] == np.array(
                    languages
                )
                sums += kernels.T @ np.hstack((kernels, one_hot))
        yield pa.record_batch({"sums": [sums.tobytes()]})

    training_data = sample.select("lang", "text").coalesce(_TRAINING_TASKS)
    partial_sums = training_data.mapInArrow(
        compute_partial_sums, "sums binary"
    ).collect()
    sums = sum(np.frombuffer(row.sums) for row in partial_sums).reshape(n_landmarks, -1)
    return sums[:, :n_landmarks], sums[:, n_landmarks:]


def _kernel_products(
    texts: pa.Array, max_ngram: int, bins: np.ndarray, vectors: np.ndarray
) -> np.ndarray:
    """Compute each text's kernel with the column ``vectors``: landmarks or their weighted sums."""
    presence = _ngram_presence(texts, max_ngram)
    norms = np.sqrt([np.count_nonzero(row) for row in presence])
    return presence.take(bins, axis=1).astype(np.float64) @ vectors / norms[:, None]


def _ngram_presence(texts: pa.Array, max_ngram: int) -> np.ndarray:
    """Return a boolean matrix of the hashed n-grams in each lower-cased, space-padded text."""
    padding = " " * max_ngram
    padded = [padding + (text or "").lower() for text in texts.to_pylist()]
    characters, text_offsets = code_points([*padded, padding])
    row_offsets = np.repeat(
        np.arange(len(texts), dtype=np.uint32) << _BIN_BITS, np.diff(text_offsets)[:-1]
    )
    presence = np.zeros(len(texts) << _BIN_BITS, bool)
    for start in range(0, len(row_offsets), _CHARACTERS_PER_BATCH):
        batch_offsets = row_offsets[start : start + _CHARACTERS_PER_BATCH]
        hashes = np.zeros(len(batch_offsets), np.uint32)
        for pos in range(start, start + max_ngram):
            hashes = (hashes + characters[pos : pos + len(batch_offsets)]) * np.uint32(
                0x9E3779B1
            )
            presence[(batch_offsets | (hashes >> (32 - _BIN_BITS))).astype(np.intp)] = (
                True
            )
    return presence.reshape(len(texts), -1)
