"""BG/NBD expected purchases for an active customer, computed without a hypergeometric function.

With x orders, age T, z = t / (alpha + T + t) and c = a + b + x - 1, the expectation within t is

    c * (1 - (1-z)^(a-1)) / (a-1)  -  (a+b-1-r) * z * (1-z)^(a-1) * S(z)

where S is a series that starts at 1 and whose k-th ratio is z * (a+b-r+k)(a+k) / ((a+b+x+k)(k+2)).
This is the published formula after Euler's transformation, with its first term separated; unlike the
original it stays finite for large x, at a = 1 and at c = 0.

Spark generates code for plain arithmetic but interprets higher-order functions, which is many times
slower. The first terms of S are therefore unrolled, and `aggregate` adds more only for rows that need
them. The expressions are SQL strings because they have hundreds of nodes, and each `Column` operation
is a call into the JVM.

The series converges more slowly as z approaches 1. A horizon that comes from the data is unbounded,
so rows where it is too long fall back to numerical integration, whose cost does not depend on z.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from tillworth.functions.numbers import sql_double

_NUM_SERIES_TERMS = 16
# The series is truncated once its terms fall below exp(-_LOG_PRECISION), about 2e-15.
_LOG_PRECISION = 34
# Above this z the integral is cheaper than the series, and above this r * z the series loses precision.
_MAX_SERIES_Z = 0.95
_MAX_SERIES_RZ = 20
# Quadrature nodes are roughly evenly spaced up to this many from the centre, and sparser beyond that.
_NUM_QUADRATURE_NODES = 40


def _ratio(k: str) -> str:
    """Build SQL for the ratio of series term k + 1 to term k, excluding the factor z."""
    return f"(_top + {k}) * (_a + {k}) / ((_bottom + {k}) * (2D + {k}))"


def _series_sql(z: str) -> str:
    """Build SQL that evaluates S(z) by Horner's method, from the last term to the first."""
    last_index = f"greatest({_NUM_SERIES_TERMS}, ceil(_decay_needed / -ln({z})))"
    series = f"""if({z} <= _largest_easy_z, 1D, aggregate(
        cast(sequence({last_index}, {_NUM_SERIES_TERMS}, -1) AS array<double>),
        1D, (_rest, _k) -> 1D + {_ratio("_k")} * {z} * _rest))"""
    for k in reversed(range(_NUM_SERIES_TERMS)):
        series = f"(1D + _ratio{k} * {z} * {series})"
    return series


def _expectation_sql(z: str) -> str:
    exponent = f"(_a - 1) * log1p(-{z})"
    leading_term = f"if(_a = 1, -log1p(-{z}), expm1({exponent}) / (1 - _a))"
    return f"(_bottom - 1) * {leading_term} - (_top - 1) * {z} * exp({exponent}) * {_series_sql(z)}"


def _integral_sql(t: str) -> str:
    """Build SQL for the mean of (1 - (1 + p * t / (alpha + T))^-(r + x)) / p over dropout probability p ~ Beta(a, b + x).

    Uses the trapezoidal rule on the log-odds of p, centred on their mode. Dividing by the sum of the
    unnormalised density weights avoids evaluating the Beta function.
    """
    posterior_b = "(_bottom - _a)"
    width = f"({_NUM_QUADRATURE_NODES} * least(0.2D, 0.4D * sqrt(1 / _a + 1 / {posterior_b})))"
    tail_lengths = (
        f"{_LOG_PRECISION} / _a + log1p({t} / _span)",
        f"{_LOG_PRECISION} / {posterior_b}",
    )
    nodes_below, nodes_above = (
        f"ceil({_NUM_QUADRATURE_NODES} * asinh(({tail_length} + 10) / {width}))"
        for tail_length in tail_lengths
    )
    offset = f"({width} * sinh(_k / {_NUM_QUADRATURE_NODES}))"
    # The logarithms of p and of 1 - p, each relative to its value at the mode.
    log_p, log_1mp = (
        f"(least({sign}{offset}, 0) - ln((_a * exp(least({offset}, 0)) + {posterior_b} * exp(least(-{offset}, 0))) / _bottom))"
        for sign in "+-"
    )
    nodes = f"""transform(sequence(-{nodes_below}, {nodes_above}), _k -> struct(
        greatest(_a / _bottom * exp({log_p}), 1e-200D) AS p,
        cosh(_k / {_NUM_QUADRATURE_NODES}) * exp(_a * {log_p} + {posterior_b} * {log_1mp}) AS weight))"""
    integrand = f"-expm1((_top - _bottom) * log1p(_node.p * {t} / _span)) / _node.p"
    return f"""aggregate({nodes}, array(0D, 0D),
        (_sums, _node) -> array(_sums[0] + _node.weight * ({integrand}), _sums[1] + _node.weight),
        _sums -> _sums[0] / _sums[1])"""


def _shared_columns(r: str, alpha: str, a: str, b: str) -> list[dict[str, str]]:
    """Return the helper columns shared by all horizons, as projections in dependency order."""
    ratios = {f"_ratio{k}": _ratio(f"{k}D") for k in range(_NUM_SERIES_TERMS)}
    # Later coefficients are bounded by the last unrolled one, except for large a or r, which the margin
    # covers. So powers of z only need to shrink the terms from that coefficient down to the tolerance.
    margin = f"3 * greatest(_a - 2, 0) + greatest({r} - {2 * _NUM_SERIES_TERMS}, 0)"
    return [
        {
            "_a": a,
            "_top": f"{a} + {b} - {r}",
            "_bottom": f"{a} + {b} + frequency",
            "_span": f"{alpha} + t_weekly",
        },
        ratios,
        {
            "_decay_needed": f"{_LOG_PRECISION} + {margin} + ln(abs({' * '.join(ratios)}) + 1e-300D)"
        },
    ]


def with_expected_purchases_if_alive(
    df: DataFrame,
    parameters: Sequence[str],
    horizons: Mapping[str, float | str],
    weight: str = "1D",
) -> DataFrame:
    """Add a column for each entry in `horizons`: an active customer's expected purchases, multiplied by `weight`.

    `parameters` (r, alpha, a, b) and `weight` are SQL expressions; a horizon is an SQL expression or a number.
    """
    helper_columns = {
        "_weight": weight,
        "_largest_easy_z": f"exp(-_decay_needed / {_NUM_SERIES_TERMS})",
    }
    output_columns = {}
    for index, (name, horizon) in enumerate(horizons.items()):
        t = f"double({horizon})" if isinstance(horizon, str) else sql_double(horizon)
        helper_columns[f"_z{index}"] = f"{t} / (_span + {t})"
        expectation = _expectation_sql(f"_z{index}")
        if isinstance(horizon, str):
            use_integral = (
                f"_z{index} > {_MAX_SERIES_Z}D OR -_top * _z{index} > {_MAX_SERIES_RZ}"
            )
            expectation = f"if({use_integral}, {_integral_sql(t)}, {expectation})"
        output_columns[name] = expr(f"_weight * ({expectation})")

    projections = [*_shared_columns(*parameters), helper_columns]
    for projection in projections:
        df = df.selectExpr(
            "*", *(f"{sql} AS {name}" for name, sql in projection.items())
        )
    return df.withColumns(output_columns).drop(
        *(name for projection in projections for name in projection)
    )
