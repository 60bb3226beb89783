"""Deterministic per-row random values.

`rand()` depends on a row's position in its partition, so a retried task or a second table written
from the same plan can get different values. These functions hash a seed, salt and row key instead.
"""

from __future__ import annotations

import itertools
import math

from pyspark.sql import Column
from pyspark.sql import functions as F

# Row key column used for sampling. Duplicate rows need distinct keys.
DRAW_KEY = "draw_key"

# A probability too small to change 1.0 when added in double precision.
_NEGLIGIBLE_PROBABILITY = 1e-17


def random_bits(seed: int, salt: str) -> Column:
    """Return a uniform integer from 0 to 2**63 - 1, independent for each row key and salt."""
    return F.shiftrightunsigned(F.xxhash64(F.lit(f"{salt}:{seed}"), DRAW_KEY), 1)


def uniform(seed: int, salt: str, low: float = 0.0, high: float = 1.0) -> Column:
    return low + (high - low) * (random_bits(seed, salt) / 2.0**63)


def uniform_integer(
    seed: int, salt: str, low: int | Column, high: int | Column
) -> Column:
    """Return a uniform `bigint` from `low` to `high`, inclusive."""
    return low + random_bits(seed, salt) % (high - low + 1)


def poisson_quantile(uniform_col: str, mean: float) -> Column:
    """Convert a column of uniform samples to Poisson counts using the inverse CDF."""
    branches, cumulative = [], 0.0
    for count in itertools.count():
        probability = math.exp(count * math.log(mean) - mean - math.lgamma(count + 1))
        cumulative += probability
        if probability > _NEGLIGIBLE_PROBABILITY:
            branches.append(f"WHEN {uniform_col} < {cumulative}D THEN {count}")
        elif count > mean:
            break
    return F.expr(f"CASE {' '.join(branches)} ELSE {count} END")
