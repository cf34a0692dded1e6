"""Numeric functions and aggregates that Spark lacks or that handle edge cases differently."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    coalesce,
    exp,
    expr,
    least,
    lit,
    pi,
    signum,
    sqrt,
    unwrap_udt,
    when,
    zip_with,
)

from hearthmart.functions.sql_text import column, literal

# Numerator and denominator of the rational approximation of the normal tail in Hart, Computer
# Approximations (1968), highest power first.
_TAIL_NUMERATOR = (
    0.0352624965998911,
    0.700383064443688,
    6.37396220353165,
    33.912866078383,
    112.079291497871,
    221.213596169931,
    220.206867912376,
)
_TAIL_DENOMINATOR = (
    0.0883883476483184,
    1.75566716318264,
    16.064177579207,
    86.7807322029461,
    296.564248779674,
    637.333633378831,
    793.826512519948,
    440.413735824752,
)
_TAIL_CUTOFF = 40.0
_BIGINT_LIMIT = 9e18


def _polynomial(coefficients: Sequence[float], x: Column) -> Column:
    value = lit(coefficients[0])
    for coefficient in coefficients[1:]:
        value = value * x + coefficient
    return value


def normal_cdf(z: Column) -> Column:
    """Compute the standard normal CDF with an absolute error below 1e-14."""
    abs_z = least(F.abs(z), lit(_TAIL_CUTOFF))
    ratio = _polynomial(_TAIL_NUMERATOR, abs_z) / _polynomial(_TAIL_DENOMINATOR, abs_z)
    return 0.5 + signum(z) * (0.5 - exp(-abs_z * abs_z / 2) * ratio)


def normal_density(x: Column, mean: Column | float, stddev: Column | float) -> Column:
    """Compute the normal probability density at ``x``."""
    z = (x - mean) / stddev
    return exp(-z * z / 2) / (sqrt(2 * pi()) * stddev)


def box_cox_sql(value: str, power: float) -> str:
    """Return SQL for the Box-Cox transform of ``1 + value``, which is null for ``value <= -1``."""
    if power == 0:
        return f"log1p({value})"
    return f"expm1({literal(float(power))} * log1p({value})) / {literal(float(power))}"


def dot_product(vector_col: str, weights: Sequence[float]) -> Column:
    """Compute the dot product with ``weights``, reading only stored entries of sparse vectors."""
    vector_struct = unwrap_udt(column(vector_col))
    indices = coalesce(
        vector_struct["indices"], expr(f"sequence(0, {len(weights) - 1})")
    )
    weight_array = expr(literal(weights))
    terms = zip_with(
        vector_struct["values"], indices, lambda value, i: value * weight_array[i]
    )
    return aggregate(terms, lit(0.0), lambda total, term: total + term)


def truncate(value: Column) -> Column:
    """Truncate a double to ``bigint``, clamping to +/-9e18 to avoid overflow."""
    exceeds_limit = F.abs(value) > _BIGINT_LIMIT
    return (
        when(exceeds_limit, signum(value) * _BIGINT_LIMIT).otherwise(value).cast("long")
    )


def sum_or_zero(values: Column | str) -> Column:
    """Sum a group's values, returning 0 instead of null if it has no non-null values."""
    return coalesce(F.sum(values), lit(0))


def varies(values: Column | str) -> Column:
    """Return an aggregate that is true if a group has at least two distinct non-null values.

    Comparing the variance to 0 is unreliable because merging partial means introduces
    floating-point error.
    """
    return coalesce(F.min(values) < F.max(values), lit(False))
