"""Deterministic sampling from a key and a seed, unaffected by task retries or row order."""

import itertools
import math

from pyspark.sql import Column
from pyspark.sql.functions import lit, sequence, shiftrightunsigned, transform, xxhash64

from tillworth.functions.text import first_matching_label

# Poisson(1) CDF, truncated where the tail probability falls below double precision.
_POISSON_CDF = tuple(
    itertools.accumulate(math.exp(-1) / math.factorial(count) for count in range(18))
)


def hash_to_uniform(*keys: Column) -> Column:
    """Map the keys to a uniform value in [0, 1) using the top 53 bits of their hash."""
    return shiftrightunsigned(xxhash64(*keys), 11) / float(2**53)


def _poisson_count(draw: Column) -> Column:
    count = first_matching_label(
        {value: draw < probability for value, probability in enumerate(_POISSON_CDF)}
    )
    return count.otherwise(len(_POISSON_CDF)).cast("tinyint")


def bootstrap_weights(key: Column, n_resamples: int, seed: int) -> Column:
    """Return an array of Poisson bootstrap weights: the number of times the row is drawn in each resample."""
    resample_ids = sequence(lit(1), lit(n_resamples))
    draws = transform(
        resample_ids, lambda resample_id: hash_to_uniform(lit(seed), resample_id, key)
    )
    return transform(draws, _poisson_count)
