"""Supported time units for the features and the purchase model. The default is weeks."""

from typing import NamedTuple, Self

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, rint

# Maps each unit to (periods per week, periods per discounting month). The `months` unit is 30 days long.
_UNITS = {
    "hours": (168, 720),
    "days": (7, 30),
    "weeks": (1, 4.345),
    "months": (7 / 30, 1),
}
_TIME_FEATURES = {"recency_cltv_week": "recency", "t_weekly": "customer_age"}


class TimeUnit(NamedTuple):
    """A time unit and its conversion factors."""

    name: str
    per_week: float
    per_month: float

    @classmethod
    def named(cls, name: str) -> Self:
        """Look up a unit by name: `hours`, `days`, `weeks` or `months`."""
        if name not in _UNITS:
            raise ValueError(
                f"the time unit must be one of {', '.join(_UNITS)}, not {name!r}"
            )
        return cls(name, *_UNITS[name])

    @property
    def letter(self) -> str:
        """The single-letter code used as the `freq` of a forecast."""
        return self.name[0].upper()

    def convert(self, weekly_features: DataFrame) -> DataFrame:
        """Convert the time features from weeks to this unit via whole days, keeping the column names the models read."""
        if self == WEEKS:
            return weekly_features
        per_day = self.per_week / 7
        return weekly_features.withColumns(
            {name: rint(7 * col(name)) * per_day for name in _TIME_FEATURES}
        )

    def label(self, scores: DataFrame) -> DataFrame:
        """Rename the converted time features to unit-neutral column names, unless the unit is weeks."""
        return scores if self == WEEKS else scores.withColumnsRenamed(_TIME_FEATURES)


TIME_UNITS = tuple(map(TimeUnit.named, _UNITS))
WEEKS = TimeUnit.named("weeks")
