"""Price arithmetic: validation, rounding, interpolation and averaging."""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import rint, try_divide, when

DECIMALS = 6
_MICROS_PER_DOLLAR = 10.0**DECIMALS
_MAX_PRICE_FOR_MICROS = 1e8


def is_priced(price: Column) -> Column:
    """Check whether ``price`` is finite. NaN is excluded because Spark orders it above infinity."""
    return (price > -math.inf) & (price < math.inf)


def round_price(price: Column) -> Column:
    """Round half up to six decimal places.

    ``F.round`` converts through a decimal string, which is slow, so it is used only for prices
    near a rounding tie or too large for the micro-dollar fast path.
    """
    micros = price * _MICROS_PER_DOLLAR
    nearest = rint(micros)
    use_fast_path = (F.abs(price) < _MAX_PRICE_FOR_MICROS) & (
        F.abs(micros - nearest) < 0.4
    )
    # Adding zero turns -0.0 into 0.0.
    return when(use_fast_path, nearest / _MICROS_PER_DOLLAR + 0.0).otherwise(
        F.round(price, DECIMALS)
    )


def interpolate(start: Column, end: Column, step: Column, n_steps: Column) -> Column:
    """Linearly interpolate between two rounded prices at ``step / n_steps`` and round the result.

    Halves and quarters often fall on a rounding tie, so the calculation uses whole micro-dollars.
    """
    micros = (
        rint(start * _MICROS_PER_DOLLAR) * (n_steps - step)
        + rint(end * _MICROS_PER_DOLLAR) * step
    )
    return round_price(micros / (n_steps * _MICROS_PER_DOLLAR))


def price_sums(price: Column) -> tuple[Column, Column, Column]:
    """Return the aggregates that `mean_from_sums` uses to compute an order-independent mean.

    A plain floating-point sum can land on either side of a rounding tie, so a rerun could
    publish a second price for the same hour. Whole micro-dollars sum exactly, so they are
    aggregated separately from each price's remainder. The third aggregate is the count.

    The sum is exact as long as every price is below 100 million dollars and their absolute values
    total less than 9 billion. Beyond that, the mean is still accurate to double precision, but
    its last digits may depend on row order.
    """
    micros = when(
        F.abs(price) < _MAX_PRICE_FOR_MICROS, rint(price * _MICROS_PER_DOLLAR)
    ).otherwise(0.0)
    return F.sum(micros), F.sum(price - micros / _MICROS_PER_DOLLAR), F.count(price)


def mean_from_sums(micros: Column, remainder: Column, count: Column) -> Column:
    """Return the mean from `price_sums` aggregates or their totals, or null if the count is 0."""
    return try_divide(micros, count * _MICROS_PER_DOLLAR) + try_divide(remainder, count)


def mean_price(price: Column) -> Column:
    """Aggregate non-null prices into an unrounded, order-independent mean."""
    return mean_from_sums(*price_sums(price))
