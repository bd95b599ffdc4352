"""Validated parameter sets for the BG/NBD and Gamma-Gamma models, with JSON persistence."""

import math
from collections.abc import Callable, Mapping
from dataclasses import asdict, dataclass, fields, replace
from numbers import Real
from typing import Any, ClassVar, NamedTuple, Self

from pyspark.sql import SparkSession

from tillworth.models.likelihood import beta_geo_sums, gamma_gamma_sums
from tillworth.models.time_units import WEEKS, TimeUnit
from tillworth.sources import files


class InvalidModelError(ValueError):
    """A model was not found, or one of its parameters is missing or not a positive number."""


@dataclass(frozen=True)
class Model:
    """Base class for a set of positive parameters, with the class-level metadata needed to fit them."""

    name: ClassVar[str]
    # Default L2 penalty coefficient.
    default_penalizer: ClassVar[float]
    # The feature columns, in the order that `sums` takes them, and the SQL predicate that validates them.
    inputs: ClassVar[tuple[str, ...]]
    requirement: ClassVar[str]
    sums: ClassVar[Callable]
    # SQL for logarithmic bins that group similar customers. The bin count is bounded by the range of a double.
    coarse_bins: ClassVar[tuple[str, ...]]

    def __post_init__(self) -> None:
        for parameter, value in asdict(self).items():
            if not isinstance(value, Real) or not 0 < value < math.inf:
                raise InvalidModelError(
                    f"{self.name} needs a positive, finite {parameter}, not {value!r}"
                )

    @classmethod
    def parameter_names(cls) -> list[str]:
        """Return the parameter names in field order."""
        return [field.name for field in fields(cls)]

    @classmethod
    def from_mapping(cls, values: Mapping[str, Any]) -> Self:
        """Build a model from the parameters in `values`, ignoring other keys."""
        return cls(*map(values.get, cls.parameter_names()))

    @classmethod
    def load(cls, spark: SparkSession, directory: str) -> Self:
        """Read the model that `save` wrote to `directory`."""
        saved = files.read_json(spark, f"{directory}/{cls.name}.json")
        if saved is None:
            raise InvalidModelError(f"{directory} holds no {cls.name} model")
        return cls.from_mapping(saved)

    def save(self, spark: SparkSession, directory: str, **fit_settings: object) -> None:
        """Write the parameters and any fit settings to `directory/NAME.json`."""
        files.write_json(
            spark, f"{directory}/{self.name}.json", asdict(self) | fit_settings
        )


@dataclass(frozen=True)
class BetaGeo(Model):
    """BG/NBD: purchase rates follow Gamma(r, alpha), and post-purchase dropout probabilities follow Beta(a, b).

    `alpha` is in the time unit of the features.
    """

    r: float
    alpha: float
    a: float
    b: float

    name = "bgnbd"
    default_penalizer = 0.001
    inputs = ("frequency", "recency_cltv_week", "t_weekly")
    requirement = (
        "frequency >= 0 AND frequency % 1 = 0 AND recency_cltv_week BETWEEN 0 AND t_weekly"
        " AND t_weekly < double('inf') AND (frequency > 0 OR recency_cltv_week = 0)"
    )
    sums = staticmethod(beta_geo_sums)
    coarse_bins = (
        "floor(4 * log1p(frequency))",
        "floor(3 * log1p(recency_cltv_week))",
        "floor(3 * log1p(t_weekly - recency_cltv_week))",
    )

    @classmethod
    def from_mapping(cls, values: Mapping[str, Any]) -> Self:
        """Build a model from the parameters in `values`, converting `alpha` from its `time_unit` to weeks."""
        model = super().from_mapping(values)
        return replace(
            model,
            alpha=model.alpha
            / TimeUnit.named(values.get("time_unit", WEEKS.name)).per_week,
        )


@dataclass(frozen=True)
class GammaGamma(Model):
    """Gamma-Gamma: a customer's order values follow Gamma(p, rate), and rates follow Gamma(q, v)."""

    p: float
    q: float
    v: float

    name = "gamma_gamma"
    default_penalizer = 0.01
    inputs = ("frequency", "monetary_cltv_avg")
    requirement = "frequency > 0 AND frequency % 1 = 0 AND monetary_cltv_avg > 0 AND monetary_cltv_avg < double('inf')"
    sums = staticmethod(gamma_gamma_sums)
    coarse_bins = ("floor(4 * log1p(frequency))", "floor(8 * ln(monetary_cltv_avg))")

    @property
    def population_mean(self) -> float | None:
        """The mean order value over all customers, or None if it is undefined because `q` is at most 1."""
        return self.p * self.v / (self.q - 1) if self.q > 1 else None


class ValueModels(NamedTuple):
    """The purchase and spend models used to forecast CLTV."""

    purchases: BetaGeo
    spend: GammaGamma

    @classmethod
    def load(cls, spark: SparkSession, directory: str) -> Self:
        """Read both models from `directory`."""
        return cls(BetaGeo.load(spark, directory), GammaGamma.load(spark, directory))

    def save(self, spark: SparkSession, directory: str) -> None:
        """Write both models to `directory`."""
        for model in self:
            model.save(spark, directory)
