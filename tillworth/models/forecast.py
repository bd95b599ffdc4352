"""Forecasts from fitted models, as built-in Spark expressions over the feature columns.

A model argument can also be the name of a struct column that holds its parameters, so that rows of
different groups, penalties or resamples are scored by their own models in one pass.
"""

from collections.abc import Mapping, Sequence
from dataclasses import asdict, astuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import explode, expr, get, lit, sequence

from tillworth.functions.numbers import sql_double
from tillworth.models.parameters import BetaGeo, GammaGamma, Model, ValueModels
from tillworth.models.purchase_series import with_expected_purchases_if_alive
from tillworth.models.time_units import TIME_UNITS, WEEKS, TimeUnit

# Default CLTV forecast horizon and monthly discount rate.
MONTHS = 6
DISCOUNT_RATE = 0.01
# Length of a discounting month in each supported time unit: hours, days, weeks, months.
PERIODS_PER_MONTH = {unit.letter: unit.per_month for unit in TIME_UNITS}
# Length of a month in the expected sales forecast, in weeks.
WEEKS_PER_SALES_MONTH = 4


def _parameter_literals(model: Model | str, model_cls: type[Model]) -> list[str]:
    if isinstance(model, str):
        return [f"{model}.{name}" for name in model_cls.parameter_names()]
    return [sql_double(value) for value in astuple(model)]


def model_array(models: Sequence[Model]) -> Column:
    """Build a literal array of parameter structs for per-row model lookup."""
    structs = (
        ", ".join(
            f"{sql_double(value)} AS {name}" for name, value in asdict(model).items()
        )
        for model in models
    )
    return expr(f"array({', '.join(f'struct({fields})' for fields in structs)})")


def with_selected_candidate(
    df: DataFrame, candidates: Sequence[ValueModels]
) -> DataFrame:
    """Add the `purchases` and `spend` structs of the model pair indexed by the `candidate` column."""
    purchases, spend = (model_array(models) for models in zip(*candidates, strict=True))
    return df.withColumns(
        {"purchases": get(purchases, "candidate"), "spend": get(spend, "candidate")}
    )


def explode_candidates(df: DataFrame, candidates: Sequence[ValueModels]) -> DataFrame:
    """Repeat each row for every pair of models, adding `candidate`, `purchases` and `spend`."""
    indexes = sequence(lit(0), lit(len(candidates) - 1))
    return with_selected_candidate(
        df.withColumn("candidate", explode(indexes)), candidates
    )


def _probability_alive_sql(model: BetaGeo | str) -> str:
    r, alpha, a, b = _parameter_literals(model, BetaGeo)
    log_time_ratio = (
        f"log1p((t_weekly - recency_cltv_week) / ({alpha} + recency_cltv_week))"
    )
    dropout_odds = (
        f"{a} / ({b} + (frequency - 1)) * exp(({r} + frequency) * {log_time_ratio})"
    )
    return f"if(frequency = 0, 1, 1 / (1 + {dropout_odds}))"


def probability_alive(model: BetaGeo | str) -> Column:
    """Return the probability that the customer is still active, or 0 if the dropout odds overflow."""
    return expr(_probability_alive_sql(model))


def purchases_if_alive(
    df: DataFrame, model: BetaGeo | str, horizons: Mapping[str, float | str]
) -> DataFrame:
    """Like `expected_purchases`, but conditional on the customer still being active."""
    return with_expected_purchases_if_alive(
        df, _parameter_literals(model, BetaGeo), horizons
    )


def expected_purchases(
    df: DataFrame, model: BetaGeo | str, horizons: Mapping[str, float | str]
) -> DataFrame:
    """Add a column of expected purchases for each entry in `horizons`, named by its key.

    A horizon is a number or an SQL expression, in the time unit of the features.
    """
    return with_expected_purchases_if_alive(
        df,
        _parameter_literals(model, BetaGeo),
        horizons,
        weight=_probability_alive_sql(model),
    )


def expected_sales(
    df: DataFrame,
    model: BetaGeo | str,
    months: Sequence[int] = (3, 6),
    unit: TimeUnit = WEEKS,
) -> DataFrame:
    """Add `exp_sales_N_month`, the expected number of purchases within N four-week months."""
    horizons = {
        f"exp_sales_{n}_month": n * WEEKS_PER_SALES_MONTH * unit.per_week
        for n in months
    }
    return expected_purchases(df, model, horizons)


def own_weight(model: GammaGamma | str) -> Column:
    """Return the weight of the customer's observed mean in their expected order value."""
    p, q, _ = _parameter_literals(model, GammaGamma)
    return expr(f"try_divide({p} * frequency, greatest({p} * frequency + {q} - 1, 0))")


def expected_order_value(model: GammaGamma | str) -> Column:
    """Return the customer's mean order value shrunk toward the population mean, or null if the result is infinite."""
    p, q, v = _parameter_literals(model, GammaGamma)
    return expr(
        f"try_divide({p} * ({v} + frequency * monetary_cltv_avg), greatest({p} * frequency + {q} - 1, 0))"
    )


def expected_average_value(df: DataFrame, model: GammaGamma | str) -> DataFrame:
    """Add `exp_average_value`, the expected value of a future order. No profit margin is applied."""
    return df.withColumn("exp_average_value", expected_order_value(model))


def aggregate_active_customers(
    df: DataFrame,
    purchases: BetaGeo | str,
    spend: GammaGamma | str,
    by: str,
    weight: str = "1",
) -> DataFrame:
    """Aggregate expected `active` customers and their total `order_value` by group, frequency and age.

    An active customer's future purchases depend only on these keys, whose cardinality does not grow
    with the number of customers. That makes totals over many periods or models cheap.
    `weight` is an SQL expression for the number of customers that a row represents.
    """
    expected_active = expr(weight) * probability_alive(purchases)
    return df.groupBy(by, "frequency", "t_weekly").agg(
        F.sum(expected_active).alias("active"),
        F.sum(expected_active * expected_order_value(spend)).alias("order_value"),
    )


def month_end_horizons(months: int, freq: str = "W") -> dict[str, float]:
    """Map a column name to the horizon at the end of each forecast month."""
    if months < 0 or freq not in PERIODS_PER_MONTH:
        raise ValueError(f"cannot forecast {months} months in the time unit {freq!r}")
    return {
        f"_by_month{month}": month * PERIODS_PER_MONTH[freq]
        for month in range(1, months + 1)
    }


def discounted_purchases(months: int, discount_rate: float) -> Column:
    """Sum the discounted monthly purchases, using the cumulative columns named by `month_end_horizons`."""
    if not discount_rate > -1:
        raise ValueError(f"the discount rate must be above -1, not {discount_rate}")
    factors = [(1 + discount_rate) ** -month for month in range(1, months + 1)] + [0]
    # Summation by parts references each cumulative total once and avoids subtracting one from another.
    terms = (
        f"{sql_double(factors[i] - factors[i + 1])} * {name}"
        for i, name in enumerate(month_end_horizons(months))
    )
    return expr(" + ".join(terms) or "0D")


def discounted_cltv(
    df: DataFrame,
    purchases: BetaGeo | str,
    spend: GammaGamma | str,
    months: int = MONTHS,
    discount_rate: float = DISCOUNT_RATE,
    freq: str = "W",
) -> DataFrame:
    """Add `cltv`, the present value of the orders expected in the coming months.

    `discount_rate` is per month and `freq` is the time unit of the features.
    """
    horizons = month_end_horizons(months, freq)
    cltv = expected_order_value(spend) * discounted_purchases(months, discount_rate)
    return (
        expected_purchases(df, purchases, horizons)
        .withColumn("cltv", cltv)
        .drop(*horizons)
    )


def purchase_count_probabilities(model: BetaGeo, num_counts: int) -> list[Column]:
    """Return the probability of exactly k purchases within `t_weekly`, for each k in `range(num_counts)`.

    Either the customer remains active after k purchases and the purchase process yields exactly k, or
    the customer drops out at the k-th purchase and the process would have yielded at least k.
    """
    r, alpha, a, b = astuple(model)
    time_ratio = f"(t_weekly / ({sql_double(alpha)} + t_weekly))"
    p_zero = f"pow(1 - {time_ratio}, {sql_double(r)})"
    probabilities, partial_sum = [], "0"
    binomial_coeff = 1.0
    p_survival = 1.0
    p_dropout = 0.0
    for k in range(num_counts):
        term = f"{sql_double(binomial_coeff)} * pow({time_ratio}, {k})"
        p_at_least_k = f"greatest(1 - {p_zero} * ({partial_sum}), 0)"
        probabilities.append(
            expr(
                f"{sql_double(p_survival)} * {p_zero} * {term} + {sql_double(p_dropout)} * {p_at_least_k}"
            )
        )
        partial_sum += f" + {term}"
        binomial_coeff *= (r + k) / (k + 1)
        p_survival, p_dropout = p_survival * (b + k) / (a + b + k), p_survival * a / (
            a + b + k
        )
    return probabilities
