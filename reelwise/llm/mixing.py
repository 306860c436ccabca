"""Resample a corpus to match target domain weights, using soft domain assignments.

Document i has t[i] tokens and a posterior p[i] over the domains. With sampling rates r[i], the
expected token counts per domain are sum(r[i] * t[i] * p[i]). Accelerated projected gradient descent
(Beck and Teboulle, 2009) finds rates in [0, max_rate] that bring them closest to the targets.

A document's gradient is the dot product of its posterior and a small per-step vector, the
preconditioned residual in `DescentState.pulls`. Rates are therefore never materialised: tasks
recompute them from these vectors, and each step is a single aggregation over all documents.
"""

from collections.abc import Iterator, Mapping
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array_repeat,
    col,
    explode,
    floor,
    lit,
    pmod,
    struct,
    xxhash64,
)

from reelwise.llm.arrays import to_struct_array, batched_udf
from reelwise.llm.documents import text_column
from reelwise.llm.domains import DomainClassifier
from reelwise.llm.staging import stage_to_parquet
from reelwise.sources.workspace import scratch_scope

_DOC_STATS_SCHEMA = "n_tokens long, posterior array<double>"


@dataclass(frozen=True)
class DescentState:
    """Gradient descent history, starting from a uniform sampling rate."""

    first_rate: float
    max_rate: float
    pulls: tuple[np.ndarray, ...] = ()

    def rates(self, posteriors: np.ndarray) -> np.ndarray:
        """Replay the descent steps to compute sampling rates for the given posteriors."""
        prev_rates = rates = np.full(len(posteriors), self.first_rate)
        for step, scaled_residual in enumerate(self.pulls):
            lookahead = _apply_momentum(rates, prev_rates, step)
            prev_rates = rates
            rates = np.clip(lookahead - posteriors @ scaled_residual, 0, self.max_rate)
        return rates


@dataclass(frozen=True)
class Mixture:
    """Fitted sampling rates, with target (``wanted``) and ``expected`` token counts per domain."""

    classifier: DomainClassifier
    descent: DescentState
    wanted: dict[str, float]
    expected: dict[str, float]


def fit_mixture(
    docs: DataFrame,
    classifier: DomainClassifier,
    targets: Mapping[str, float],
    budget: float = 1.0,
    max_rate: float = 4.0,
    tolerance: float = 1e-4,
    max_steps: int = 100,
) -> Mixture:
    """Fit sampling rates that allocate ``budget`` times the corpus's tokens by ``targets``.

    Targets are normalised to sum to 1 over the classifier's domains. Residuals are preconditioned
    by the inverse second moments of the posteriors, so one step suffices unless rates are clipped.
    The descent stops when the totals match the targets or stop changing, within ``tolerance``
    relative to the corpus size. If the targets are infeasible, ``expected`` differs from
    ``wanted``. If there are no tokens or no known target domains, all rates equal the budget.
    """
    if not 0 < budget <= max_rate or any(weight < 0 for weight in targets.values()):
        raise ValueError(
            "The budget must be above 0 and at most max_rate, and no target negative."
        )
    domains = classifier.domains
    descent = DescentState(float(budget), max_rate)
    weights = np.array([targets.get(domain, 0.0) for domain in domains])
    if not weights.any():
        return Mixture(classifier, descent, {}, {})

    with scratch_scope(docs.sparkSession):
        stats_udf = batched_udf(classifier.describe, _DOC_STATS_SCHEMA)
        doc_stats = stage_to_parquet(
            docs.select(stats_udf(text_column()).alias("own")).select("own.*")
        )
        moments = _weighted_moments(
            doc_stats, DescentState(1.0, max_rate), len(domains)
        )
        corpus_tokens = moments.sum()
        target_totals = budget * corpus_tokens * weights / weights.sum()
        preconditioner = np.linalg.pinv(
            moments + 1e-9 * corpus_tokens * np.eye(len(domains))
        )
        prev_totals = totals = budget * moments.sum(axis=0)
        for step in range(max_steps):
            scaled_residual = preconditioner @ (
                _apply_momentum(totals, prev_totals, step) - target_totals
            )
            descent = replace(descent, pulls=(*descent.pulls, scaled_residual))
            prev_totals, totals = totals, _weighted_moments(
                doc_stats, descent, len(domains)
            ).sum(axis=0)
            max_error, max_change = (
                np.abs(totals - target_totals).max(),
                np.abs(totals - prev_totals).max(),
            )
            if min(max_error, 10 * max_change) <= tolerance * corpus_tokens:
                break
    totals_by_domain = (
        dict(zip(domains, values.tolist())) for values in (target_totals, totals)
    )
    return Mixture(classifier, descent, *totals_by_domain)


def build_sampling_plan(docs: DataFrame, mixture: Mixture, seed: int = 0) -> DataFrame:
    """Return ``doc_id``, ``n_tokens``, ``posterior``, ``rate`` and sampled ``copies`` per row.

    The posterior follows the classifier's domain order. The rate is stochastically rounded using a
    hash of id, text and ``seed``, so reruns and duplicate rows get the same count, and null ids are
    sampled like any other. Equal posteriors get equal rates. Null texts and texts without words get
    rate 0, and long texts are not truncated. Other columns are ignored, and empty input returns an
    empty result.
    """
    return _sample_copy_counts(docs, mixture, seed).select(
        "row.doc_id", "own.*", "copies"
    )


def resample(docs: DataFrame, mixture: Mixture, seed: int = 0) -> DataFrame:
    """Replicate each row by its ``copies`` in `build_sampling_plan`, preserving all columns."""
    repeats = explode(array_repeat(lit(0), col("copies").cast("int")))
    return (
        _sample_copy_counts(docs, mixture, seed).select("row", repeats).select("row.*")
    )


def _sample_copy_counts(docs: DataFrame, mixture: Mixture, seed: int) -> DataFrame:
    def compute_rates(texts: pa.Array) -> pa.Array:
        token_counts, posteriors = mixture.classifier.describe(texts).flatten()
        rates = mixture.descent.rates(_to_matrix(posteriors)) * (
            token_counts.to_numpy() > 0
        )
        return to_struct_array(
            n_tokens=token_counts, posterior=posteriors, rate=rates.round(9)
        )

    stats_col = batched_udf(compute_rates, f"{_DOC_STATS_SCHEMA}, rate double")(
        text_column()
    ).alias("own")
    uniform_draw = pmod(xxhash64(lit(seed), "doc_id", "text"), lit(2**40)) / 2**40
    with_rates = docs.select(
        struct("*").alias("row"), stats_col, uniform_draw.alias("draw")
    )
    return with_rates.select(
        "row", "own", floor(col("own.rate") + col("draw")).alias("copies")
    )


def _weighted_moments(
    doc_stats: DataFrame, descent: DescentState, n_domains: int
) -> np.ndarray:
    """Sum rate * tokens * p p' over all documents. Column sums are the per-domain token totals."""

    def compute_partial_sums(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        sums = np.zeros((n_domains, n_domains))
        for batch in batches:
            posteriors = _to_matrix(batch["posterior"])
            expected_tokens = descent.rates(posteriors) * batch["n_tokens"].to_numpy()
            sums += (posteriors.T * expected_tokens) @ posteriors
        yield pa.record_batch({"cell": np.arange(sums.size), "value": sums.ravel()})

    partial_sums = doc_stats.mapInArrow(compute_partial_sums, "cell long, value double")
    moments = np.zeros((n_domains, n_domains))
    for cell, value in partial_sums.groupBy("cell").sum("value").collect():
        moments.flat[cell] = value
    return moments


def _apply_momentum(current: np.ndarray, previous: np.ndarray, step: int) -> np.ndarray:
    return current + max(step - 1, 0) / (step + 2) * (current - previous)


def _to_matrix(posteriors: pa.ListArray) -> np.ndarray:
    return posteriors.flatten().to_numpy().reshape(len(posteriors), -1)
