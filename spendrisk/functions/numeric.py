"""Column expressions for flags, rounding and order-independent sums."""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    coalesce,
    count,
    lit,
    rint,
    try_divide,
    when,
)

# Added to the denominator to avoid division by zero in the z-score and a card's impulse share of spend.
EPSILON = 1e-5


def flag(condition: Column) -> Column:
    """Return 1 if the condition is true, or 0 if it is false or null."""
    return when(condition, 1).otherwise(0)


def is_finite(value: Column) -> Column:
    """Check that the value is neither NaN nor infinite. Null input returns null."""
    return F.abs(value) < math.inf


def finite_or_zero(value: Column) -> Column:
    """Cast to double, replacing null, NaN, infinities and unparseable strings with 0."""
    number = value.try_cast("double")
    return when(is_finite(number), number).otherwise(0.0)


def zero_if_null(value: Column | str) -> Column:
    return coalesce(value, lit(0))


def ratio_or_zero(numerator: Column | str, denominator: Column | str) -> Column:
    return zero_if_null(try_divide(numerator, denominator))


def round_half_even(value: Column, places: int) -> Column:
    """Scale the double, round half to even and scale back, as NumPy does.

    Spark's ``bround`` uses the decimal string representation instead, and differs on values such as 203/400.
    """
    scale = float(10**places)
    return rint(value * scale) / scale


def to_minor_units(value: Column, scale: int) -> Column:
    """Convert a decimal quantity to its minor unit, such as an amount to cents.

    Integers below 2**53 add exactly as doubles, so their sums are deterministic across
    partitionings and task retries, at a fraction of the cost of decimals. Values with precision
    finer than the minor unit are not rounded.
    """
    scaled = value * float(scale)
    rounded = rint(scaled)
    return when(rounded / float(scale) == value, rounded).otherwise(scaled)


def cents(amount: Column) -> Column:
    return to_minor_units(amount, 100)


def money_sum(amount: Column, where: Column | None = None) -> Column:
    """Aggregate amounts into an exact sum, optionally filtered by ``where``. Return 0 if there are none."""
    amount_cents = cents(amount) if where is None else when(where, cents(amount))
    return zero_if_null(F.sum(amount_cents)) / 100


def money_mean(amount: Column, where: Column | None = None) -> Column:
    """Aggregate amounts into a mean computed from their exact sum. Return null if there are none."""
    amount_cents = cents(amount) if where is None else when(where, cents(amount))
    return try_divide(F.sum(amount_cents), count(amount_cents) * 100)


def sum_struct_field(entries: Column, field: str) -> Column:
    """Sum an integer field over an array of structs."""
    return aggregate(
        entries, lit(0).cast("long"), lambda acc, entry: acc + entry[field]
    )
