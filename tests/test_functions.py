import math
from datetime import UTC, date, datetime

from pyspark.sql import functions as F

from linkrank.functions.numbers import (
    binary_exponent,
    is_finite,
    rounded_sort_key,
    non_inlined_literal,
)
from linkrank.functions.time import week_start
from tests.support import make_df


def evaluate(spark, expression, values, data_type="double"):
    df = make_df(spark, f"x {data_type}", [(value,) for value in values])
    return [row[0] for row in df.select(expression).collect()]


def test_is_finite_rejects_null_nan_and_infinity(spark):
    values = [0.0, -1e308, None, math.nan, math.inf, -math.inf]
    assert evaluate(spark, is_finite("x"), values) == [
        True,
        True,
        False,
        False,
        False,
        False,
    ]


def test_binary_exponent_is_exact_at_power_of_two_boundaries(spark):
    powers = [2.0**exponent for exponent in range(-1073, 1024)]
    values = [
        math.nextafter(power, toward)
        for power in powers
        for toward in (0, power, math.inf)
    ]
    exponents = evaluate(spark, binary_exponent(F.col("x")), values)
    assert exponents == [math.frexp(value)[1] - 1 for value in values]


def test_rounded_sort_key_compares_eight_significant_digits(spark):
    values = [
        0.0,
        9.9999999e-5,
        9.99999999e-5,
        1e-4,
        1.00000001e-4,
        1.0000001e-4,
        7.0,
        math.inf,
    ]
    keys = evaluate(spark, rounded_sort_key("x"), values)
    assert [sorted(set(keys)).index(key) for key in keys] == [0, 1, 2, 2, 2, 3, 4, 5]


def test_non_inlined_literal_prevents_constant_folding(spark):
    df = spark.range(2).select(non_inlined_literal(0.25, "id"))
    assert df.collect() == [(0.25,), (0.25,)]
    assert "[0.25][" in df._jdf.queryExecution().optimizedPlan().toString()


def test_weeks_start_on_monday_in_utc(spark):
    timestamps = [
        datetime(2025, 3, 9, 23, 59, 59, 999_999, tzinfo=UTC),
        datetime(2025, 3, 10, tzinfo=UTC),
        datetime(1969, 12, 28, 23, 59, 59, 500_000, tzinfo=UTC),
    ]
    week_starts = evaluate(spark, week_start("x"), timestamps, "timestamp")
    assert week_starts == [date(2025, 3, 3), date(2025, 3, 10), date(1969, 12, 22)]
