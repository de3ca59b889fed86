"""Numeric column expressions with the measurement rules spelled out once.

Division by zero yields NULL rather than an error or infinity, rounding is
half-up, casts to whole numbers cut toward zero, and decimal results that do
not fit yield NULL.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

# Persons in the national television universe, the denominator of national ratings.
NATIONAL_UNIVERSE = 112143960

# Exact type for summing sample weights: sums do not depend on the order of addition.
WEIGHT_TYPE = DecimalType(38, 10)


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def ratio(numerator: Column | str, denominator: Column | str) -> Column:
    """numerator / denominator, NULL when the denominator is 0 or NULL."""
    return F.try_divide(_col(numerator), _col(denominator))


def dec4(x: Column | str, precision: int = 38) -> Column:
    """Half-up rounding to four decimal places, typed decimal(precision, 4).

    A double is rounded on its shortest decimal representation, so 0.00005
    becomes 0.0001. A value that does not fit gives NULL.
    """
    return _col(x).try_cast(DecimalType(precision, 4))


def whole(x: Column | str) -> Column:
    """Cast to bigint, cutting toward zero; NaN or overflow gives NULL."""
    return _col(x).try_cast("bigint")


def round_half_up(x: Column | str, places: int = 0) -> Column:
    """Half-up rounding of a double to a number of places (not banker's rounding)."""
    return F.round(_col(x), places)


def probability_from_log(log10_miss_sum: Column | str) -> Column:
    """Chance of at least one view from the summed log10 chances of missing each item."""
    return F.lit(1.0) - F.pow(F.lit(10.0), _col(log10_miss_sum))


def zero_as_one(p: Column | str) -> Column:
    """A probability of exactly 0 counts as one whole viewer; NULL stays NULL."""
    c = _col(p)
    return F.when(c == 0, F.lit(1.0)).otherwise(c)


# Sums of measures run in whole micro-units (1e-6) as longs: exact for values with up to six
# decimals, independent of the order of addition, and fully code-generated. Every measure of the
# feed (factors, hours, minutes, log chances) has at most six decimals.
MICRO = 1e6


# Probabilities (at most 1 each, a handful per household) are summed at 1e-15, close to double
# precision, with ample headroom in a long.
FINE = 1e15


def micro_units(x: Column | str, scale: float = MICRO) -> Column:
    """A double as a whole number of 1/scale units, rounded half-up (a bigint); millionths by default."""
    return F.floor(_col(x) * F.lit(scale) + F.lit(0.5))


def from_micro(x: Column | str, scale: float = MICRO) -> Column:
    """A sum of units back to a double."""
    return _col(x) / F.lit(scale)


def probability_sum(p: Column | str) -> Column:
    """Order-independent sum of probabilities, in units of 1e-15."""
    return from_micro(F.sum(micro_units(p, FINE)), FINE)


# Log chances of missing an item are summed at 1e-12, so that small ones don't vanish.
LOG_UNITS = 1e12


# 10 to this power is 0 as a double: below it, and at minus infinity, a view is certain.
CERTAIN = -400.0


def log_units(x: Column | str) -> Column:
    """A log chance in whole units of 1e-12."""
    return micro_units(F.when(_col(x) < CERTAIN, F.lit(CERTAIN)).otherwise(_col(x)), LOG_UNITS)


def log_sum(x: Column | str) -> Column:
    """Order-independent sum of log chances; exactly 0 only when they add up to 0."""
    return from_micro(F.sum(log_units(x)), LOG_UNITS)


def wide_sum(units: Column | str) -> Column:
    """Sum of whole units without the limit of a long, as a decimal.

    Partial sums per household fit in a long and add up fastest there; a node, a selection or a report key
    has no such bound.
    """
    return F.sum(_col(units).cast("decimal(20,0)"))


def exact_share(times: Column | str, units: Column | str, rows: Column | str) -> Column:
    """times x units / rows as a decimal with twelve places, so that sums of such means stay exact; NULL without rows."""
    product = _col(times).cast("decimal(13,0)") * _col(units).cast("decimal(19,0)")
    return F.try_divide(product.cast("decimal(26,0)"), _col(rows).cast("decimal(11,0)"))


def exact_value(units: Column | str) -> Column:
    """A decimal sum of millionths as a decimal value."""
    return _col(units) * F.lit(Decimal("0.000001"))


def household_sum(x: Column | str) -> Column:
    """fixed_sum for groups that hold one household, or amounts below 9e12."""
    return from_micro(F.sum(micro_units(x)))


def fixed_sum(x: Column | str) -> Column:
    """Order-independent sum of a double column, as a double.

    Doubles added in different orders differ in their last bits, and a value
    on a half-way point (the mean of two four-decimal factors, say) can then
    round either way. Summing whole micro-units and converting once keeps
    every result reproducible across partitionings and engines.
    """
    return from_micro(wide_sum(micro_units(x)))


def exact_weight(w: Column | str) -> Column:
    """A sample weight as an exact decimal, NULL counting as 0."""
    return F.coalesce(_col(w).try_cast(WEIGHT_TYPE), F.lit(0).cast(WEIGHT_TYPE))


# Bucket keys of value_bucket: NULL sorts below every number, NaN above.
VALUE_BUCKET_OF_NULL = -4_000_000
_POSITIVE_BASE = 2_000_000
_NAN_BUCKET = 4_000_000
_POS_INF_BUCKET = 3_900_000
_NEG_INF_BUCKET = -3_900_000


def value_bucket(v: Column | str, per_octave: int = 256) -> Column:
    """An order-preserving bucket number for a double.

    Buckets are equally wide on a log scale (per_octave per doubling), so a
    value's bucket needs no statistics of its group and dense clusters as well
    as far outliers spread over many buckets. v1 < v2 implies
    bucket(v1) <= bucket(v2); NULL takes the lowest bucket, as NULLs sort first.
    """
    c = _col(v)
    level = F.floor(F.log2(F.abs(c)) * F.lit(float(per_octave)))
    return (
        F.when(c.isNull(), F.lit(VALUE_BUCKET_OF_NULL))
        .when(F.isnan(c), F.lit(_NAN_BUCKET))
        .when(c == float("inf"), F.lit(_POS_INF_BUCKET))
        .when(c == float("-inf"), F.lit(_NEG_INF_BUCKET))
        .when(c == 0, F.lit(0))
        .when(c > 0, F.lit(_POSITIVE_BASE) + level)
        .otherwise(-(F.lit(_POSITIVE_BASE) + level))
        .cast("bigint")
    )
