"""Column expressions for return and trading day calculations."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_max,
    date_add,
    exp,
    floor,
    least,
    lit,
    log,
    pmod,
    sequence,
    struct,
    transform,
    try_divide,
    unix_date,
    when,
    zip_with,
)

from navledger.functions.evaluation import bind_once

DAYS_PER_YEAR = 365
TRADING_DAYS_PER_YEAR = 252

_NEWTON_STEPS = 60
_NEWTON_TOLERANCE = 1e-14


def return_percentage(start: Column, end: Column) -> Column:
    """Return the percent change from ``start`` to ``end``; null if either is null or start is 0."""
    return try_divide(end - start, start) * 100


def annual_percentage(start: Column, end: Column, days: Column) -> Column:
    """Compute the annualised return (CAGR) from ``start`` to ``end`` over ``days``, in percent."""
    return (F.pow(end / start, try_divide(lit(DAYS_PER_YEAR), days)) - 1) * 100


def weekdays_between(start: Column, end: Column) -> Column:
    """Count the weekdays (Monday to Friday) between two dates, excluding both endpoints."""

    def count_weekdays_before(day: Column) -> Column:
        since_monday = unix_date(day) + 3  # 1970-01-01 was a Thursday
        return 5 * floor(since_monday / 7) + least(pmod(since_monday, 7), lit(5))

    return (
        count_weekdays_before(end) - count_weekdays_before(date_add(start, 1))
    ).cast("int")


def array_sum(numbers: Column) -> Column:
    """Sum an array of doubles."""
    return aggregate(numbers, lit(0.0), lambda acc, x: acc + x)


def solve_annuity_growth(years: Column, final_value: Column) -> Column:
    """Solve for the annual growth factor ``g`` at which unit payments grow to ``final_value``.

    ``years`` holds the age of each payment. Solves ``ln(sum(exp(x * years))) = ln(final_value)``
    for ``x = ln(g)`` with Newton's method. When all years are positive, the left side is convex
    and increasing, so the method converges from any initial guess. Exponents are shifted by their
    maximum (the log-sum-exp trick) to avoid overflow on extreme prices.
    """

    def newton_step(rate: Column) -> Column:
        exponents = transform(years, lambda age: rate * age)

        def compute_step(shift: Column) -> Column:
            weights = transform(years, lambda age: exp(rate * age - shift))
            slope = array_sum(
                zip_with(weights, years, lambda weight, age: weight * age)
            )
            return bind_once(
                array_sum(weights),
                lambda total: (log(final_value) - shift - log(total)) * total / slope,
            )

        return bind_once(array_max(exponents), compute_step)

    def make_state(rate: Column, step: Column) -> Column:
        return struct(rate.alias("rate"), step.alias("step"))

    def update_state(acc: Column, _: Column) -> Column:
        updated = bind_once(
            newton_step(acc["rate"]), lambda step: make_state(acc["rate"] + step, step)
        )
        return when(F.abs(acc["step"]) > _NEWTON_TOLERANCE, updated).otherwise(acc)

    steps = sequence(lit(1), lit(_NEWTON_STEPS))
    return exp(aggregate(steps, make_state(lit(0.0), lit(1.0)), update_state)["rate"])
