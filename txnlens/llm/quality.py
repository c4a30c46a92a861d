"""A positive-unlabelled (PU) quality classifier trained on trusted documents and web text.

Web text is a mixture of positive (good) and negative (bad) documents. If a fraction ``prior`` is
positive, the negative risk equals the loss on all web text minus ``prior`` times the loss on trusted
documents. The model minimises the unbiased risk but keeps this difference non-negative, since only
overfitting could push it below zero (Kiryo, Niu, du Plessis and Sugiyama, 2017). The class prior is
estimated from the same two sets by best-bin estimation (Garg, Wu, Smola, Balakrishnan and Lipton,
2021).

The web text stays on the cluster. Only global sums are collected to the driver.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from txnlens.llm.arrays import binary_to_rows, rows_to_binary
from txnlens.llm.corpus import select_texts, deduplicate_by_doc_id
from txnlens.llm.tasks import Columns, filter_texts, map_partitions, map_texts, numbers
from txnlens.llm.text_statistics import STATISTIC_NAMES, text_statistics
from txnlens.operators.frames import aggregate, project, repartition_if_small
from txnlens.sources.scratch import ScratchSpace

_TRAINING_STEPS = 600
_LEARNING_RATE = 0.1
# Scaled by 1 / sqrt(number of positives) to match the noise in the risk estimate.
_WEIGHT_DECAY = 0.04
_MAX_DEVIATIONS = 4
_MIN_SCALE = 0.02
_TRUSTED_QUANTILE_RANGE = (0.02, 0.98)
_CONFIDENCE = 0.9

# Recompute the unlabelled loss after this many steps, or once a weight has changed by this much.
_STEPS_PER_PASS = 60
_MAX_UPDATE_PER_PASS = 1.0
# Terms are summed in fixed point so the result does not depend on summation order.
_FIXED_POINT_SCALE = 2.0**28

_STATISTICS_SCHEMA = "doc_id bigint, row binary"


@dataclass(frozen=True)
class QualityModel:
    """A logistic model over each statistic's deviation from its typical range in trusted text.

    Weights are non-positive, so a deviation not seen in training cannot raise a score.
    """

    low: np.ndarray
    high: np.ndarray
    scale: np.ndarray
    weights: np.ndarray
    bias: float = 0.0
    prior: float = 0.5

    def deviations(self, statistics: np.ndarray) -> np.ndarray:
        excess = (
            (statistics - self.high) / self.scale,
            (self.low - statistics) / self.scale,
        )
        return np.clip(np.hstack(excess), 0, _MAX_DEVIATIONS)

    def score(self, texts: pa.Array) -> np.ndarray:
        deviations = self.deviations(text_statistics(texts.fill_null("")))
        return _sigmoid((deviations * self.weights).sum(axis=1) + self.bias)


def fit_quality_model(
    docs: DataFrame, trusted: DataFrame, max_sample: int = 20_000
) -> QualityModel:
    """Fit a model on ``docs``, treating those with a ``doc_id`` in ``trusted`` as positives.

    Training uses the full text of all documents and of at most ``max_sample`` positives, sampled
    by id hash. The result does not depend on partitioning or row order. If there are no trusted
    documents, the returned model is untrained and scores every text 0.5.
    """
    texts = select_texts(deduplicate_by_doc_id(docs))
    n_stats = len(STATISTIC_NAMES)
    model = QualityModel(
        np.zeros(n_stats), np.zeros(n_stats), np.ones(n_stats), np.zeros(2 * n_stats)
    )
    trusted_ids = texts.select("doc_id").join(trusted, "doc_id", "left_semi")
    positives = _sample_statistics(texts, trusted_ids, max_sample)
    if not len(positives):
        return model
    low, high = np.quantile(positives, _TRUSTED_QUANTILE_RANGE, axis=0)
    with ScratchSpace(docs.sparkSession, "quality") as scratch:
        unlabelled = _UnlabelledAggregator(
            scratch.store(
                map_texts(
                    repartition_if_small(texts),
                    _compute_batch_statistics,
                    _STATISTICS_SCHEMA,
                ).select("row")
            )
        )
        model = replace(
            model, low=low, high=high, scale=np.maximum(unlabelled.std(), _MIN_SCALE)
        )
        features = _inputs(model, positives)
        discriminator_theta = _fit_rmsprop(
            model, features, unlabelled, _logistic_loss_gradients
        )
        thresholds = np.sort(_compute_margins(features, discriminator_theta))
        counts = unlabelled.total(
            lambda x: _compute_histogram(
                thresholds, _compute_margins(_inputs(model, x), discriminator_theta)
            )
        )
        prior = _estimate_best_bin_prior(thresholds, counts)
        theta = _fit_rmsprop(
            model,
            features,
            unlabelled,
            lambda margins, loss: _pu_risk_gradients(margins, loss, prior),
        )
    return replace(model, weights=theta[:-1], bias=float(theta[-1]), prior=prior)


def score_quality(docs: DataFrame, model: QualityModel) -> DataFrame:
    """Return ``doc_id``, ``score`` (0 to 1) and ``predicted`` for each input row.

    ``predicted`` is 1 if the score is at least 0.5. A null text is scored as empty, and long texts
    are not truncated. Rows with a null or duplicate ``doc_id`` are scored like any other, and empty
    input returns no rows.
    """

    def score_batch(batch: pa.RecordBatch) -> Columns:
        return {"doc_id": batch["doc_id"], "score": model.score(batch["text"])}

    scored = map_texts(
        repartition_if_small(docs.select("doc_id", "text")),
        score_batch,
        "doc_id bigint, score double",
    )
    return project(scored, "*", predicted="int(score >= 0.5)")


def drop_low_quality(docs: DataFrame, model: QualityModel) -> DataFrame:
    """Keep the rows that ``score_quality`` predicts as positive, with all their columns."""
    return filter_texts(docs, lambda texts: model.score(texts) >= 0.5)


def estimate_prior(positive_scores: np.ndarray, mixture_scores: np.ndarray) -> float:
    """Estimate the fraction of positives in a mixture from scores that rank positives higher.

    At a threshold that no negative passes, the mixture's pass rate is the prior times the
    positives' pass rate. The threshold with the lowest upper confidence bound on that ratio is used.
    """
    thresholds = np.sort(positive_scores)
    return _estimate_best_bin_prior(
        thresholds, _compute_histogram(thresholds, mixture_scores)
    )


class _UnlabelledAggregator:
    """Distributed aggregations over the materialized statistics of all unlabelled documents."""

    def __init__(self, rows: DataFrame) -> None:
        self._rows, self._size = rows, rows.count()

    def total(self, partial_sum_fn: Callable[[np.ndarray], np.ndarray]) -> np.ndarray:
        """Sum the integer vectors that ``partial_sum_fn`` returns for each batch of statistics."""

        def emit_partial_sums(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
            for batch in batches:
                sums = partial_sum_fn(
                    binary_to_rows(batch["row"], np.float64, len(STATISTIC_NAMES))
                )
                yield {"cell": np.arange(len(sums)), "value": sums}

        partial_sums = map_partitions(
            self._rows, emit_partial_sums, "cell int, value bigint"
        )
        totals = aggregate(
            partial_sums, ["cell"], value="double(sum(CAST(value AS decimal(38, 0))))"
        )
        return numbers(totals.toArrow().sort_by("cell"), "value")

    def std(self) -> np.ndarray:
        sums = self.total(
            lambda x: _round_to_int64(np.hstack((x, x**2)) * _FIXED_POINT_SCALE).sum(
                axis=0
            )
        )
        mean, mean_square = np.split(sums / _FIXED_POINT_SCALE / self._size, 2)
        return np.sqrt(np.maximum(mean_square - mean**2, 0))

    def loss(
        self, model: QualityModel, theta: np.ndarray
    ) -> tuple[float, np.ndarray, np.ndarray]:
        """Return the mean logistic loss, gradient and Hessian with all labels set to negative."""

        def sum_loss_terms(statistics: np.ndarray) -> np.ndarray:
            features = _inputs(model, statistics)
            margins = _compute_margins(features, theta)[:, None]
            probs = _sigmoid(margins)
            loss_and_gradient = _round_to_int64(
                np.hstack((np.logaddexp(0, margins), probs * features))
                * _FIXED_POINT_SCALE
            )
            hessian_factor = _round_to_int64(
                np.sqrt(probs * (1 - probs) * _FIXED_POINT_SCALE) * features
            )
            return np.append(
                loss_and_gradient.sum(axis=0), hessian_factor.T @ hessian_factor
            )

        means = self.total(sum_loss_terms) / _FIXED_POINT_SCALE / self._size
        n_params = len(theta)
        return (
            means[0],
            means[1 : n_params + 1],
            means[n_params + 1 :].reshape(n_params, n_params),
        )


def _round_to_int64(values: np.ndarray) -> np.ndarray:
    return np.rint(values).astype(np.int64)


def _inputs(model: QualityModel, statistics: np.ndarray) -> np.ndarray:
    return np.column_stack((model.deviations(statistics), np.ones(len(statistics))))


def _compute_margins(features: np.ndarray, theta: np.ndarray) -> np.ndarray:
    """Compute margins without a matrix product, whose rounding can vary with a row's position."""
    return (features * theta).sum(axis=1)


def _compute_histogram(thresholds: np.ndarray, scores: np.ndarray) -> np.ndarray:
    """Count scores per bin, where bin ``i`` holds those reaching exactly ``i`` sorted thresholds."""
    return np.bincount(
        np.searchsorted(thresholds, scores, "right"), minlength=len(thresholds) + 1
    )


def _estimate_best_bin_prior(thresholds: np.ndarray, counts: np.ndarray) -> float:
    """Estimate the prior from the sorted positive scores and the mixture's histogram over them."""
    sample_sizes = np.array([len(thresholds), counts.sum()])
    positive_pass_rate = 1 - np.searchsorted(thresholds, thresholds) / sample_sizes[0]
    mixture_pass_rate = 1 - np.cumsum(counts)[:-1] / sample_sizes[1]
    error_bounds = np.sqrt(np.log(4 / (1 - _CONFIDENCE)) / 2 / sample_sizes)
    best_bin = np.argmin((mixture_pass_rate + error_bounds.sum()) / positive_pass_rate)
    return float(min(mixture_pass_rate[best_bin] / positive_pass_rate[best_bin], 1))


def _compute_batch_statistics(batch: pa.RecordBatch) -> Columns:
    return {
        "doc_id": batch["doc_id"],
        "row": rows_to_binary(text_statistics(batch["text"])),
    }


def _sample_statistics(
    texts: DataFrame, ids: DataFrame, sample_size: int
) -> np.ndarray:
    """Collect statistics for the ``sample_size`` documents in ``ids`` with the lowest id hashes."""
    # Pre-filter to about twice the sample size before sorting.
    hashed_ids = project(ids, "doc_id", lot="xxhash64(doc_id) / pow(2, 64) + 0.5")
    sampled_ids = (
        hashed_ids.filter(f"lot * {ids.count()} <= {2 * sample_size}")
        .orderBy("lot")
        .limit(sample_size)
    )
    sampled_texts = texts.join(sampled_ids.hint("broadcast"), "doc_id", "left_semi")
    rows = (
        map_texts(sampled_texts, _compute_batch_statistics, _STATISTICS_SCHEMA)
        .toArrow()
        .sort_by("doc_id")
    )
    return binary_to_rows(
        rows["row"].combine_chunks(), np.float64, len(STATISTIC_NAMES)
    )


def _logistic_loss_gradients(
    positives: np.ndarray, web_loss: float
) -> tuple[np.ndarray, int]:
    """Return the logistic loss gradients for classifying trusted versus unlabelled text."""
    return -_sigmoid(-positives), 1


def _pu_risk_gradients(
    positives: np.ndarray, web_loss: float, prior: float
) -> tuple[np.ndarray, int]:
    """Return the unbiased PU risk gradients, or ascend the negative risk while it is below 0."""
    if web_loss < prior * np.logaddexp(0, positives).mean():
        return prior * _sigmoid(positives), -1
    return np.full(len(positives), -prior), 1


def _fit_rmsprop(
    model: QualityModel,
    positives: np.ndarray,
    unlabelled: _UnlabelledAggregator,
    gradient_fn: Callable[[np.ndarray, float], tuple[np.ndarray, int]],
) -> np.ndarray:
    """Fit the weights and bias using RMSProp with a linearly decaying learning rate.

    ``gradient_fn`` returns the objective's gradients with respect to each positive's margin and to
    the unlabelled loss. Between passes over the unlabelled data, that loss is approximated by its
    second-order Taylor expansion.
    """
    theta, mean_sq_grad, anchor_theta = np.zeros((3, positives.shape[1]))
    for step in range(_TRAINING_STEPS):
        if (
            step % _STEPS_PER_PASS == 0
            or np.abs(theta - anchor_theta).max() > _MAX_UPDATE_PER_PASS
        ):
            anchor_theta = theta.copy()
            loss, anchor_grad, hessian = unlabelled.loss(model, anchor_theta)
        theta_delta = theta - anchor_theta
        grad_delta = hessian @ theta_delta
        margin_grads, web_loss_grad = gradient_fn(
            positives @ theta, loss + (anchor_grad + grad_delta / 2) @ theta_delta
        )
        gradient = margin_grads @ positives / len(positives) + web_loss_grad * (
            anchor_grad + grad_delta
        )
        gradient[:-1] += _WEIGHT_DECAY / np.sqrt(len(positives)) * theta[:-1]
        mean_sq_grad = 0.9 * mean_sq_grad + 0.1 * gradient**2
        theta -= (
            _LEARNING_RATE
            * (1 - step / _TRAINING_STEPS)
            * gradient
            / (np.sqrt(mean_sq_grad) + 1e-8)
        )
        theta[:-1] = np.minimum(theta[:-1], 0)
    return theta


def _sigmoid(margins: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(margins / 2)
