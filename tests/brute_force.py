"""Brute-force reference implementations of the models, sharing no code with the library."""

import math
from collections.abc import Callable

import numpy as np

lgamma = np.vectorize(math.lgamma, otypes=[float])


def beta_geo_log_likelihood(parameters, x, recency, age):
    r, alpha, a, b = parameters
    odds = np.where(
        x > 0,
        a / (b + np.maximum(x, 1) - 1) * ((alpha + age) / (alpha + recency)) ** (r + x),
        0,
    )
    purchase_term = (
        lgamma(r + x) - lgamma(r) + r * np.log(alpha) - (r + x) * np.log(alpha + age)
    )
    survival_term = lgamma(a + b) + lgamma(b + x) - lgamma(b) - lgamma(a + b + x)
    return purchase_term + survival_term + np.log1p(odds)


def gamma_gamma_log_likelihood(parameters, x, m):
    p, q, v = parameters
    gamma_terms = lgamma(p * x + q) - lgamma(p * x) - lgamma(q)
    return (
        gamma_terms
        + q * np.log(v)
        + (p * x - 1) * np.log(m)
        + p * x * np.log(x)
        - (p * x + q) * np.log(x * m + v)
    )


def purchase_objective(features, penalizer=0.001) -> Callable:
    columns = [
        features[name].to_numpy(float)
        for name in ("frequency", "recency_cltv_week", "t_weekly")
    ]
    scale = np.array([1, columns[2].max(), 1, 1])
    return (
        lambda at: penalizer * np.sum((at / scale) ** 2)
        - beta_geo_log_likelihood(at, *columns).mean()
    )


def spend_objective(features, penalizer=0.01) -> Callable:
    columns = [
        features[name].to_numpy(float) for name in ("frequency", "monetary_cltv_avg")
    ]
    return (
        lambda at: penalizer * np.sum(np.square(at))
        - gamma_gamma_log_likelihood(at, *columns).mean()
    )


def minimize_nelder_mead(objective: Callable, initial_params) -> np.ndarray:
    """Minimize the objective with the Nelder-Mead simplex method, searching over positive parameters in log space."""

    def evaluate(point):
        return objective(np.exp(point)), tuple(point)

    origin = np.log(initial_params)
    simplex = sorted(map(evaluate, [origin, *(origin + 0.5 * np.eye(len(origin)))]))
    while np.ptp([point for _, point in simplex], axis=0).max() > 1e-7:
        points = np.array([point for _, point in simplex])
        centroid = points[:-1].mean(axis=0)
        direction = centroid - points[-1]
        trial = evaluate(centroid + direction)
        if trial < simplex[0]:
            trial = min(trial, evaluate(centroid + 2 * direction))
        elif trial >= simplex[-2]:
            trial = evaluate(centroid - direction / 2)
        simplex = sorted(
            [*simplex[:-1], trial]
            if trial[0] < simplex[-1][0]
            else map(evaluate, (points + points[0]) / 2)
        )
    return np.exp(simplex[0][1])


def fit_reference_purchase_model(features, penalizer=0.001) -> np.ndarray:
    return minimize_nelder_mead(
        purchase_objective(features, penalizer), [1, features.t_weekly.max(), 1, 1]
    )


def fit_reference_spend_model(features, penalizer=0.01) -> np.ndarray:
    return minimize_nelder_mead(spend_objective(features, penalizer), [1, 1, 1])


def numerical_gradient(function: Callable, at, step=1e-4) -> np.ndarray:
    at = np.asarray(at, dtype=float)
    return np.array(
        [
            (function(at + delta) - function(at - delta)) / (2 * delta.sum())
            for delta in np.diag(step * at)
        ]
    )


def hessian(function: Callable, at) -> np.ndarray:
    return numerical_gradient(lambda point: numerical_gradient(function, point), at)


def expected_purchases(parameters, t, x, recency, age):
    """Compute expected purchases by numerical integration over the dropout probability p ~ Beta(a, b + x)."""
    r, alpha, a, b = parameters
    x, recency, age = (
        np.atleast_1d(np.asarray(column, dtype=float)) for column in (x, recency, age)
    )
    logit = np.arange(-40 / a - 20, 40 / b + 10, 0.1)[:, None]
    log_p = -np.logaddexp(0, -logit)
    log_1mp = -np.logaddexp(0, logit)
    log_density = a * log_p + (b + x) * log_1mp
    density = np.exp(log_density - log_density.max(axis=0))
    p = np.exp(np.maximum(log_p, -600))
    expected_given_p = -np.expm1(-(r + x) * np.log1p(p * t / (alpha + age))) / p
    log_odds = np.log(a / (b + np.maximum(x, 1) - 1)) + (r + x) * np.log(
        (alpha + age) / (alpha + recency)
    )
    p_alive = np.where(x > 0, np.exp(-np.logaddexp(0, log_odds)), 1)
    return p_alive * (density * expected_given_p).sum(axis=0) / density.sum(axis=0)


def reference_expected_purchases(features, parameters, t):
    return expected_purchases(
        parameters, t, features.frequency, features.recency_cltv_week, features.t_weekly
    )


def reference_order_value(features, parameters):
    p, q, v = parameters
    return (
        p
        * (v + features.frequency * features.monetary_cltv_avg)
        / (p * features.frequency + q - 1)
    ).to_numpy()


def reference_cltv(features, purchase_parameters, spend_parameters):
    monthly_purchases = np.diff(
        [
            reference_expected_purchases(features, purchase_parameters, 4.345 * month)
            for month in range(7)
        ],
        axis=0,
    )
    return reference_order_value(features, spend_parameters) * (
        1.01 ** -np.arange(1.0, 7) @ monthly_purchases
    )
