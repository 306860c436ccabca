"""A softmax classifier that predicts a text's domain probabilities from hashed word features."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, xxhash64

from reelwise.llm.arrays import (
    as_lists,
    to_struct_array,
    batched_udf,
    sizes_to_offsets,
    from_lists,
    offsets_to_row_indices,
    concat_ranges,
)
from reelwise.llm.documents import text_column
from reelwise.llm.sampling import bottom_k_sample
from reelwise.llm.staging import workbench
from reelwise.llm.words import (
    TokenizedTexts,
    sorted_unique_per_row,
    split_words,
    hash_words,
)
from reelwise.operators.joins import lookup_join

_BIN_BITS = 16
_EPOCHS = 8
_BATCH_SIZE = 64
_LEARNING_RATE = 0.5
# L1 regularisation keeps the weights of the many uninformative words at zero.
_L1_PENALTY = 0.0005


@dataclass(frozen=True)
class DomainClassifier:
    """A linear model with per-domain ``weights`` on binary hashed word features, and ``biases``."""

    domains: list[str]
    weights: np.ndarray
    biases: np.ndarray

    def describe(self, texts: pa.Array) -> pa.StructArray:
        """Return each text's word count (``n_tokens``) and ``posterior`` over the domains."""
        words = split_words(texts, lower=True)
        posteriors = _predict_posteriors(
            self.weights, self.biases, *_hash_word_features(words)
        )
        offsets = np.arange(len(texts) + 1) * len(self.domains)
        return to_struct_array(
            n_tokens=words.counts, posterior=as_lists(posteriors.ravel(), offsets)
        )


def fit_domain_classifier(
    docs: DataFrame,
    labels: DataFrame,
    domains: list[str],
    texts_per_domain: int = 2_000,
) -> DomainClassifier:
    """Fit a classifier on the ``domains`` with documents in ``labels`` (``doc_id``, ``domain``).

    Up to ``texts_per_domain`` full texts are sampled per domain by id hash. The biases are then
    corrected to match the class priors of all labelled documents. Labels that contain a null or
    name another domain are ignored, and duplicate labels count once.
    """
    doc_ids = docs.select(col("doc_id").cast("long"))
    typed_labels = labels.select(
        col("doc_id").cast("long"), col("domain").cast("string")
    )
    valid_labels = lookup_join(
        typed_labels.filter(col("domain").isin(domains)), doc_ids, "doc_id", "left_semi"
    )
    with workbench(docs.sparkSession) as materialise:
        hashed_labels = valid_labels.withColumn("draw", xxhash64("doc_id"))
        sampled_labels = materialise(
            bottom_k_sample(hashed_labels, "domain", texts_per_domain)
        )
    domain_counts = dict(
        sampled_labels.filter("rank = 1").select("domain", "total").collect()
    )
    classes = [domain for domain in domains if domain in domain_counts]
    if not classes:
        return DomainClassifier([], np.zeros((0, 1 << _BIN_BITS)), np.zeros(0))

    featurise_udf = batched_udf(
        lambda texts: as_lists(*_hash_word_features(split_words(texts, lower=True))),
        "array<int>",
    )
    # This broadcast has at most len(domains) * texts_per_domain rows.
    training_data = (
        docs.select(col("doc_id").cast("long"), text_column())
        .join(broadcast(sampled_labels), "doc_id")
        .select("domain", "rank", featurise_udf("text").alias("bins"))
        .groupBy("domain", "rank")
        .agg(F.max("bins").alias("bins"))
        .toArrow()
        .sort_by([("domain", "ascending"), ("rank", "ascending")])
    )
    bins, offsets = from_lists(training_data["bins"].combine_chunks())
    class_ids = np.array(
        [classes.index(domain) for domain in training_data["domain"].to_pylist()]
    )
    weights, biases = _train(bins.to_numpy(), offsets, np.eye(len(classes))[class_ids])
    downsampling_factors = np.array(
        [domain_counts[domain] for domain in classes]
    ) / np.bincount(class_ids)
    return DomainClassifier(classes, weights, biases + np.log(downsampling_factors))


def _hash_word_features(words: TokenizedTexts) -> tuple[np.ndarray, np.ndarray]:
    """Return the hash bins of each text's distinct words, plus one bin for its repetition level."""
    word_bins = (hash_words(words) >> (64 - _BIN_BITS)).astype(np.int32)
    bins, offsets = sorted_unique_per_row(word_bins, words.bounds)
    repetition_bins = (2 * np.log2((words.counts + 1) / (np.diff(offsets) + 1))).astype(
        np.int32
    )
    return np.insert(bins, offsets[1:], repetition_bins), offsets + np.arange(
        len(offsets)
    )


def _predict_posteriors(
    weights: np.ndarray, biases: np.ndarray, bins: np.ndarray, offsets: np.ndarray
) -> np.ndarray:
    row_indices = offsets_to_row_indices(offsets)
    n_texts = len(offsets) - 1
    logits = np.tile(biases, (n_texts, 1))
    for domain_idx, domain_weights in enumerate(weights):
        logits[:, domain_idx] += np.bincount(row_indices, domain_weights[bins], n_texts)
    exp_logits = np.exp(logits - logits.max(axis=1, keepdims=True, initial=-np.inf))
    return exp_logits / exp_logits.sum(axis=1, keepdims=True)


def _train(
    bins: np.ndarray, offsets: np.ndarray, targets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Minimise the cross-entropy using AdaGrad with dual averaging (Duchi et al., JMLR 2011)."""
    shape = targets.shape[1], (1 << _BIN_BITS) + 1
    params = np.zeros(shape)
    grad_sum = np.zeros(shape)
    grad_sq_sum = np.full(shape, 1e-4)
    penalty = np.append(np.full(1 << _BIN_BITS, _L1_PENALTY), 0)
    sizes = np.diff(offsets)
    rng = np.random.default_rng(0)
    order = np.concatenate([rng.permutation(len(targets)) for _ in range(_EPOCHS)])
    for step, start in enumerate(range(0, len(order), _BATCH_SIZE), start=1):
        batch = order[start : start + _BATCH_SIZE]
        batch_bins, batch_offsets = bins[
            concat_ranges(offsets[batch], sizes[batch])
        ], sizes_to_offsets(sizes[batch])
        posteriors = _predict_posteriors(
            params, params[:, -1], batch_bins, batch_offsets
        )
        errors = (posteriors - targets[batch]) / len(batch)
        gradient = np.stack(
            [
                np.bincount(batch_bins, np.repeat(error, sizes[batch]), shape[1])
                for error in errors.T
            ]
        ).astype(np.float64)
        gradient[:, -1] = errors.sum(axis=0)
        grad_sum += gradient
        grad_sq_sum += gradient**2
        soft_thresholded = grad_sum - np.clip(grad_sum, -step * penalty, step * penalty)
        params = -_LEARNING_RATE * soft_thresholded / np.sqrt(grad_sq_sum)
    return params[:, :-1], params[:, -1]
