"""Penalised maximum likelihood estimation using repeated Spark aggregations.

An initial aggregation validates the customers and groups them into coarse bins, whose optimum is close
to the true one. Each subsequent Newton step is one more aggregation over all customers, in which every
task returns the log-likelihood with its gradient and Hessian. Three such passes are usually enough.
Any number of fits can share the same passes: both models, several penalties, groups or bootstrap
resamples. No customer rows are shuffled or collected, so skewed group sizes add no cost.

Features are read once per pass; materialize them first.
"""

import warnings
from collections import defaultdict
from collections.abc import Sequence
from dataclasses import astuple, dataclass
from functools import partial
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr, lit

from tillworth.models.likelihood import SUMS_SCHEMA, LikelihoodRequest, partition_sums
from tillworth.models.newton import NewtonOptimizer
from tillworth.models.parameters import BetaGeo, GammaGamma, Model, ValueModels

# Parameters below this threshold are treated as having converged to zero.
_NEAR_ZERO_THRESHOLD = 1e-6


class FitError(RuntimeError):
    """A fit had no rows, had rows that its model cannot take, or did not converge."""


class ModelWarning(UserWarning):
    """A fit converged, but its parameters may be degenerate."""


class FitRequest(NamedTuple):
    """A model class to fit and its L2 penalty coefficient."""

    kind: type[Model]
    penalizer: float


DEFAULT_FIT_REQUESTS = tuple(
    FitRequest(model_cls, model_cls.default_penalizer)
    for model_cls in (BetaGeo, GammaGamma)
)


@dataclass(frozen=True, eq=False)
class FitResult:
    """A fitted model and its fit statistics."""

    model: Model
    customers: int
    mean_log_likelihood: float
    penalty: np.ndarray
    curvature: np.ndarray

    def standard_errors(self) -> list[float | None]:
        """Return the parameters' standard errors, or all None if the Hessian is not positive definite."""
        information = self.customers * self.curvature
        try:
            inverse_cholesky = np.linalg.inv(np.linalg.cholesky(information))
        except np.linalg.LinAlgError:
            return [None] * len(information)
        return np.linalg.norm(inverse_cholesky, axis=0).tolist()


@dataclass(eq=False)
class _FitProblem:
    """The state of one in-progress fit, over the rows with nonzero weight in `sample`."""

    kind: type[Model]
    sample: int
    search: NewtonOptimizer
    customers: int = 0

    def outcome(self) -> FitResult | FitError:
        optimizer = self.search
        if not optimizer.converged:
            return FitError(
                f"{self.kind.name} did not converge; it stopped at {optimizer.point.tolist()}"
            )
        model = self.kind(*optimizer.point.tolist())
        return FitResult(
            model,
            self.customers,
            optimizer.mean_log_likelihood,
            optimizer.penalty,
            optimizer.curvature,
        )


def _select_model_inputs(
    features: DataFrame, model_classes: Sequence[type[Model]], *extra_columns: Column
) -> DataFrame:
    input_names = dict.fromkeys(
        name for model_cls in model_classes for name in model_cls.inputs
    )
    return features.select(
        *(expr(f"double({name}) AS {name}") for name in input_names), *extra_columns
    )


def _aggregate_coarse_bins(
    inputs_df: DataFrame, model_classes: Sequence[type[Model]]
) -> dict[str, np.ndarray]:
    """Collect customer counts and feature means per sample, model and bin. Invalid rows go in a separate bin."""
    bin_structs = ", ".join(
        f"struct('{model_cls.name}' AS model, if({model_cls.requirement}, xxhash64({', '.join(model_cls.coarse_bins)}), NULL) AS cell)"
        for model_cls in model_classes
    )
    input_names = [name for name in inputs_df.columns if name != "sample"]
    max_age_sql = "max(t_weekly)" if "t_weekly" in input_names else "1"
    table = (
        inputs_df.selectExpr("*", f"inline(array({bin_structs}))")
        .groupBy("sample", "model", "cell")
        .agg(
            expr("count(*) AS customers"),
            expr("cell IS NOT NULL AS usable"),
            expr(f"{max_age_sql} AS longest"),
            *(expr(f"avg({name}) AS {name}") for name in input_names),
        )
        .toArrow()
        .sort_by("cell")
    )
    return {name: table[name].to_numpy() for name in table.column_names}


def _initialize_problem(
    request: FitRequest, sample: int, bins: dict[str, np.ndarray]
) -> _FitProblem | FitError:
    """Validate one sample's coarse bins and warm-start its optimizer from their optimum."""
    model_cls = request.kind
    mask = (bins["sample"] == sample) & (bins["model"] == model_cls.name)
    if not mask.any():
        return FitError(f"{model_cls.name} has no customers to fit")
    if invalid_count := bins["customers"][mask & ~bins["usable"]].sum():
        return FitError(
            f"{model_cls.name} cannot take {invalid_count} customers; it needs {model_cls.requirement}"
        )

    # Scale alpha by the maximum customer age so that the penalty does not depend on the time unit.
    max_age = bins["longest"][mask].max()
    scales = np.array(
        [max_age if name == "alpha" else 1.0 for name in model_cls.parameter_names()]
    )
    if not scales.all():
        return FitError(
            f"{model_cls.name} needs a customer whose first order lies before the analysis date"
        )
    coarse_optimizer = NewtonOptimizer(scales, request.penalizer / scales**2)
    weight, *inputs = (
        bins[name][mask].astype(float) for name in ("customers", *model_cls.inputs)
    )
    while coarse_optimizer.running:
        coarse_optimizer.advance(
            model_cls.sums(coarse_optimizer.point, weight, *inputs)
        )
    # Log-space gradients vanish near zero, so a coarse optimum there is not a reliable starting point.
    use_warm_start = (
        coarse_optimizer.converged
        and coarse_optimizer.point.min() > _NEAR_ZERO_THRESHOLD
    )
    return _FitProblem(
        model_cls,
        sample,
        NewtonOptimizer(
            coarse_optimizer.point if use_warm_start else scales,
            coarse_optimizer.penalty,
        ),
    )


def _solve_problems(inputs_df: DataFrame, problems: Sequence[_FitProblem]) -> None:
    """Run all optimizers until they stop, sharing one aggregation per iteration."""
    while running := [problem for problem in problems if problem.search.running]:
        requests = [
            LikelihoodRequest(
                problem.kind.sums,
                problem.kind.inputs,
                problem.search.point,
                problem.sample,
            )
            for problem in running
        ]
        partial_sums_df = inputs_df.mapInArrow(
            partial(partition_sums, requests), SUMS_SCHEMA
        )
        sums = defaultdict(list)
        for request_index, _, total in sorted(
            partial_sums_df.groupBy("probe", "position").sum("total").collect()
        ):
            sums[request_index].append(total)
        for index, problem in enumerate(running):
            if index not in sums:
                raise FitError(
                    f"{problem.kind.name} has no customers to fit in sample {problem.sample}"
                )
            problem.customers = int(sums[index][0])
            problem.search.advance(np.array(sums[index]))


def fit_groups(
    features: DataFrame,
    group_index: Column,
    num_groups: int,
    requests: Sequence[FitRequest] = DEFAULT_FIT_REQUESTS,
) -> list[list[FitResult | FitError]]:
    """Fit every request to each of a small number of groups, identified by the zero-based `group_index`.

    A failed fit returns its error in place of a result and does not stop the others.
    """
    model_classes = list(dict.fromkeys(request.kind for request in requests))
    inputs_df = _select_model_inputs(
        features, model_classes, group_index.alias("sample")
    )
    bins = _aggregate_coarse_bins(inputs_df, model_classes)
    problems = [
        [_initialize_problem(request, index, bins) for request in requests]
        for index in range(num_groups)
    ]
    _solve_problems(
        inputs_df,
        [
            problem
            for group in problems
            for problem in group
            if isinstance(problem, _FitProblem)
        ],
    )
    return [
        [
            problem.outcome() if isinstance(problem, _FitProblem) else problem
            for problem in group
        ]
        for group in problems
    ]


def require_fit(outcome: FitResult | FitError) -> FitResult:
    """Return the fit result, raising if the fit failed and warning if its parameters are degenerate."""
    if isinstance(outcome, FitError):
        raise outcome
    model = outcome.model
    if min(astuple(model)) < _NEAR_ZERO_THRESHOLD:
        warnings.warn(f"a parameter ran to zero in {model}", ModelWarning, stacklevel=2)
    if isinstance(model, GammaGamma) and model.population_mean is None:
        message = f"q is at most 1 in {model}, so every expected order value exceeds the observed one"
        warnings.warn(message, ModelWarning, stacklevel=2)
    return outcome


def fit_all(
    features: DataFrame, requests: Sequence[FitRequest] = DEFAULT_FIT_REQUESTS
) -> list[FitResult]:
    """Fit every request to all customers in shared passes. Raise `FitError` if any fit fails."""
    (outcomes,) = fit_groups(features, lit(0), 1, requests)
    return [require_fit(outcome) for outcome in outcomes]


def fit_bgnbd(
    features: DataFrame, penalizer: float = BetaGeo.default_penalizer
) -> FitResult:
    """Fit the purchase model."""
    return fit_all(features, [FitRequest(BetaGeo, penalizer)])[0]


def fit_gamma_gamma(
    features: DataFrame, penalizer: float = GammaGamma.default_penalizer
) -> FitResult:
    """Fit the spend model. `v` is penalised in currency units, so large order values push `q` below 1."""
    return fit_all(features, [FitRequest(GammaGamma, penalizer)])[0]


def fit_models(
    features: DataFrame,
    purchase_penalizer: float = BetaGeo.default_penalizer,
    spend_penalizer: float = GammaGamma.default_penalizer,
) -> ValueModels:
    """Fit both models. Each penalty affects only its own model."""
    fits = fit_all(
        features,
        [
            FitRequest(BetaGeo, purchase_penalizer),
            FitRequest(GammaGamma, spend_penalizer),
        ],
    )
    return ValueModels(*(fit.model for fit in fits))


def refit_resamples(
    features: DataFrame, weights_col: str, num_resamples: int, fits: Sequence[FitResult]
) -> list[list[FitResult]]:
    """Refit `fits` on each resample, reusing their penalties and warm-starting from their optima.

    The array column `weights_col` holds the number of times each customer is drawn in each resample.
    """
    model_classes = [type(fit.model) for fit in fits]
    problems = [
        [
            _FitProblem(
                type(fit.model),
                index,
                NewtonOptimizer(np.array(astuple(fit.model)), fit.penalty),
            )
            for fit in fits
        ]
        for index in range(num_resamples)
    ]
    inputs_df = _select_model_inputs(
        features, model_classes, col(weights_col).alias("weights")
    )
    _solve_problems(
        inputs_df, [problem for resample in problems for problem in resample]
    )
    return [
        [require_fit(problem.outcome()) for problem in resample]
        for resample in problems
    ]
