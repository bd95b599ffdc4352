"""Executor-side computation of log-likelihood sums with their gradients and Hessians.

Spark has no log-gamma function, so these sums are computed with NumPy over Arrow batches. The formulas
are those of Fader, Hardie and Lee, "Counting Your Customers the Easy Way" (2005) and "RFM and CLV:
Using Iso-Value Curves for Customer Base Analysis" (2005).
"""

import sys
from collections.abc import Callable, Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

SUMS_SCHEMA = "probe long, position long, total double"
_STIRLING_SHIFT = 16


class LikelihoodRequest(NamedTuple):
    """A request to evaluate one model's likelihood sums at given parameters, over one weighted sample."""

    sums: Callable[..., np.ndarray]
    inputs: tuple[str, ...]
    parameters: np.ndarray
    sample: int


def log_gamma_with_derivatives(values: np.ndarray | float) -> np.ndarray:
    """Return rows of log-gamma, digamma and trigamma, using Stirling's series on a shifted argument."""
    values = np.atleast_1d(values)
    shift_terms = values + np.arange(_STIRLING_SHIFT)[:, None]
    y = values + _STIRLING_SHIFT
    u = y**-2.0
    stirling = [
        (y - 0.5) * np.log(y)
        - y
        + np.log(2 * np.pi) / 2
        + (1 / 12 - u * (1 / 360 - u * (1 / 1260 - u / 1680))) / y,
        np.log(y) - 0.5 / y - u * (1 / 12 - u * (1 / 120 - u * (1 / 252 - u / 240))),
        (1 + 0.5 / y + u * (1 / 6 - u * (1 / 30 - u * (1 / 42 - u / 30)))) / y,
    ]
    return np.array(stirling) - np.sum(
        [np.log(shift_terms), 1 / shift_terms, -(shift_terms**-2.0)], axis=1
    )


def _pack_sums(
    weight: np.ndarray,
    log_likelihood: float,
    gradient: Sequence[float],
    hessian: Sequence,
) -> np.ndarray:
    return np.concatenate([[weight.sum(), log_likelihood], gradient, np.ravel(hessian)])


def unpack_means(
    sums: np.ndarray, num_params: int
) -> tuple[float, np.ndarray, np.ndarray]:
    """Unpack `sums` into the mean log-likelihood, gradient and Hessian."""
    means = sums[1:] / sums[0]
    return (
        float(means[0]),
        means[1 : num_params + 1],
        means[num_params + 1 :].reshape(num_params, num_params),
    )


def _order_counts(x: np.ndarray, weight: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct order counts and their total weights; the gamma terms need no other data."""
    unique_x, inverse_indices = np.unique(x, return_inverse=True)
    return unique_x, np.bincount(inverse_indices, weight)


def beta_geo_sums(
    parameters: np.ndarray,
    weight: np.ndarray,
    x: np.ndarray,
    recency: np.ndarray,
    age: np.ndarray,
) -> np.ndarray:
    """Compute the BG/NBD sums: the log-likelihood of an active customer, plus ln(1 + dropout odds)."""
    r, alpha, a, b = parameters
    unique_x, counts = _order_counts(x, weight)
    log_rising_r, log_rising_b, log_rising_ab = (
        (log_gamma_with_derivatives(base + unique_x) - log_gamma_with_derivatives(base))
        @ counts
        for base in (r, b, a + b)
    )
    shape = r + x
    scale_age = 1 / (alpha + age)
    scale_recency = 1 / (alpha + recency)
    log_exposure = np.log1p(age / alpha)

    log_likelihood = (
        log_rising_r[0]
        + log_rising_b[0]
        - log_rising_ab[0]
        - weight @ (shape * log_exposure + x * np.log(alpha))
    )
    gradient = np.array(
        [
            log_rising_r[1] - weight @ log_exposure,
            weight @ (r / alpha - shape * scale_age),
            -log_rising_ab[1],
            log_rising_b[1] - log_rising_ab[1],
        ]
    )

    log_time_ratio = np.log1p((age - recency) * scale_recency)
    posterior_b = np.where(x > 0, b + (x - 1), 1.0)
    log_odds = np.where(
        x > 0, np.log(a / posterior_b) + shape * log_time_ratio, -np.inf
    )
    log1p_odds = np.logaddexp(0, log_odds)
    dropout_weight = weight * np.exp(log_odds - log1p_odds)
    log_odds_gradient = np.array(
        [
            log_time_ratio,
            shape * (scale_age - scale_recency),
            np.full_like(x, 1 / a),
            -1 / posterior_b,
        ]
    )

    h_r_alpha = weight @ (1 / alpha - scale_age) + dropout_weight @ (
        scale_age - scale_recency
    )
    h_alpha_alpha = weight @ (
        shape * scale_age**2 - r / alpha**2
    ) + dropout_weight @ (shape * (scale_recency**2 - scale_age**2))
    hessian = (
        log_odds_gradient * (dropout_weight * np.exp(-log1p_odds))
    ) @ log_odds_gradient.T + [
        [log_rising_r[2], h_r_alpha, 0, 0],
        [h_r_alpha, h_alpha_alpha, 0, 0],
        [0, 0, -log_rising_ab[2] - dropout_weight.sum() / a**2, -log_rising_ab[2]],
        [
            0,
            0,
            -log_rising_ab[2],
            log_rising_b[2]
            - log_rising_ab[2]
            + dropout_weight @ log_odds_gradient[3] ** 2,
        ],
    ]
    return _pack_sums(
        weight,
        log_likelihood + weight @ log1p_odds,
        gradient + log_odds_gradient @ dropout_weight,
        hessian,
    )


def gamma_gamma_sums(
    parameters: np.ndarray, weight: np.ndarray, x: np.ndarray, order_value: np.ndarray
) -> np.ndarray:
    """Compute the Gamma-Gamma sums: the log-density of a customer's mean order value, given their order count."""
    p, q, v = parameters
    unique_x, counts = _order_counts(x, weight)
    log_gamma_joint = log_gamma_with_derivatives(p * unique_x + q)
    log_ratio_p = log_gamma_joint - log_gamma_with_derivatives(p * unique_x)
    log_ratio_q = log_gamma_joint - log_gamma_with_derivatives(q)
    spend = x * order_value
    spend_term = np.log1p(v / spend)
    prior_term = np.log1p(spend / v)
    posterior_scale = 1 / (spend + v)
    expected_rate = (p * x + q) * posterior_scale

    log_likelihood = (
        log_ratio_p[0] - log_gamma_with_derivatives(q)[0]
    ) @ counts - weight @ (p * x * spend_term + q * prior_term + np.log(order_value))
    gradient = [
        (unique_x * log_ratio_p[1]) @ counts - weight @ (x * spend_term),
        log_ratio_q[1] @ counts - weight @ prior_term,
        weight @ (q / v - expected_rate),
    ]
    h_pq = (unique_x * log_gamma_joint[2]) @ counts
    h_pv = -weight @ (x * posterior_scale)
    h_qv = weight @ (1 / v - posterior_scale)
    hessian = [
        [(unique_x**2 * log_ratio_p[2]) @ counts, h_pq, h_pv],
        [h_pq, log_ratio_q[2] @ counts, h_qv],
        [h_pv, h_qv, weight @ (expected_rate * posterior_scale - q / v**2)],
    ]
    return _pack_sums(weight, log_likelihood, gradient, hessian)


def _split_by_sample(batch: pa.RecordBatch) -> dict[int, tuple[np.ndarray, np.ndarray]]:
    """Map each sample to its row indices and weights, from either a `sample` ID or a per-sample `weights` array."""
    if "weights" in batch.schema.names:
        weight_matrix = batch["weights"].flatten().to_numpy().reshape(len(batch), -1).T
        return {
            sample: (np.flatnonzero(weights), weights[weights != 0])
            for sample, weights in enumerate(weight_matrix)
            if weights.any()
        }
    sort_order = np.argsort(batch["sample"].to_numpy(), kind="stable")
    samples, start_offsets = np.unique(
        batch["sample"].to_numpy()[sort_order], return_index=True
    )
    sample_indices = zip(samples, np.split(sort_order, start_offsets[1:]), strict=True)
    return {
        sample: (row_indices, np.ones(len(row_indices)))
        for sample, row_indices in sample_indices
    }


def partition_sums(
    probes: Sequence[LikelihoodRequest], batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Reduce one partition to partial likelihood sums for each request in `probes`."""
    totals = {}
    for batch in filter(len, batches):
        samples = _split_by_sample(batch)
        columns = {
            name: batch[name].to_numpy()
            for name in batch.schema.names
            if name != "weights"
        }
        for index, request in enumerate(probes):
            if request.sample in samples:
                row_indices, weights = samples[request.sample]
                inputs = (columns[name][row_indices] for name in request.inputs)
                totals[index] = totals.get(index, 0) + request.sums(
                    request.parameters, weights.astype(float), *inputs
                )
    for index, sums in totals.items():
        yield pa.record_batch(
            {"probe": [index] * len(sums), "position": range(len(sums)), "total": sums}
        )
