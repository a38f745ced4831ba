"""Column expressions for ranks and other doubles."""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F


def is_finite(value: Column | str) -> Column:
    """Return false for null, NaN and infinite values, and true otherwise."""
    return F.coalesce(F.abs(value) < math.inf, F.lit(False))


def finite_or_null(col_name: str) -> Column:
    """Replace NaN and infinite values with null."""
    return F.when(is_finite(col_name), F.col(col_name))


def or_zero(value: Column | str) -> Column:
    """Return the value as a double, replacing null with 0.0."""
    return F.coalesce(value, F.lit(0.0))


def ratio(
    numerator: Column | str, denominator: Column | str, otherwise: float = 0.0
) -> Column:
    """Divide safely, returning ``otherwise`` if either operand is null or ``denominator`` is 0."""
    return F.coalesce(F.try_divide(numerator, denominator), F.lit(otherwise))


def rounded_sort_key(value: Column | str, digits: int = 8) -> Column:
    """Build a sort key that orders positive values as if rounded to ``digits`` significant digits.

    Floating-point sums vary in their low-order bits between runs. Values that differ only by this
    error tie under this key, so a secondary key can order them deterministically.
    Non-positive values sort below all others.
    """
    exponent = F.floor(F.log10(value))
    scale = 10.0 ** (digits - 1)
    mantissa = F.rint(F.try_divide(value, F.pow(F.lit(10.0), exponent)) * scale)
    key = F.nanvl(exponent * (9 * scale) + mantissa, F.lit(math.inf))
    return F.coalesce(key, F.lit(-math.inf))


def binary_exponent(value: Column) -> Column:
    """Return the integer b with ``2**b <= value < 2**(b + 1)``, exact even near a power of two."""
    nearest = F.rint(F.log2(value))
    return (
        F.when(F.pow(F.lit(2.0), nearest) > value, nearest - 1)
        .otherwise(nearest)
        .cast("int")
    )


def non_inlined_literal(value: float, any_column: str) -> Column:
    """Build a literal that Spark codegen does not inline, for values that change every iteration.

    A plain literal is inlined in the generated code, forcing recompilation and JIT warm-up on each
    iteration. An array is passed by reference, provided its index cannot be constant-folded.
    """
    return F.array(F.lit(float(value)))[F.hash(any_column) % 1]


def hash_long(value: Column | str, seed: int) -> Column:
    """Hash a value to a long, deterministically across retries. Distinct longs never collide."""
    return F.xxhash64(F.lit(seed), value)


def deterministic_uniform(*keys: Column | str) -> Column:
    """Hash the keys to a uniform value strictly between 0 and 1 that is stable across retries."""
    num_buckets = 2**20
    return (F.pmod(F.xxhash64(*keys), F.lit(num_buckets)) + 0.5) / num_buckets
