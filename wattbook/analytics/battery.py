"""Battery arbitrage profit per node, assuming perfect price foresight."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    aggregate,
    array,
    col,
    collect_list,
    count,
    get,
    greatest,
    lit,
    rint,
    sort_array,
    struct,
    transform,
)

from wattbook.feeds import ENERGY_CURVES, SERIES_KEYS
from wattbook.functions.clock import format_year_month
from wattbook.functions.prices import DECIMALS, round_price
from wattbook.operators.series import (
    mean_per_hour,
    filter_by_curves,
    filter_valid_hours,
)

CAPACITY_MWH = 4
EFFICIENCY_PERCENT = 85


def _compute_max_profit(
    prices: Column, capacity: int, efficiency_percent: int
) -> Column:
    """Compute the maximum profit by dynamic programming over the hourly prices.

    The accumulator holds the best balance for each state of charge, or null if that state is not
    yet reachable. Balances are whole hundredths of a micro-dollar, so sums are exact.
    """

    def update_balances(balances: Column, price_micros: Column) -> Column:
        return transform(
            balances,
            lambda idle_balance, charge_level: greatest(
                idle_balance,
                get(balances, charge_level - 1) - 100 * price_micros,
                get(balances, charge_level + 1) + efficiency_percent * price_micros,
            ),
        )

    initial_balances = array(lit(0.0), *[lit(None)] * capacity)
    scaled_prices = transform(prices, lambda price: rint(price * 10**DECIMALS))
    return aggregate(scaled_prices, initial_balances, update_balances)[0] / (
        100 * 10**DECIMALS
    )


def compute_arbitrage_values(
    prices: DataFrame,
    capacity: int = CAPACITY_MWH,
    efficiency_percent: int = EFFICIENCY_PERCENT,
) -> DataFrame:
    """Return the maximum battery arbitrage ``profit`` per energy series and calendar month.

    The battery starts and ends each month empty. In each valid hour with a price, it idles,
    charges one MWh, or discharges one MWh and earns ``efficiency_percent`` of the price.
    Prices are averaged per hour first, so each group collects at most 745 values.
    """
    ordered_prices = sort_array(collect_list(struct("hour_no", "price")))["price"]
    return (
        filter_valid_hours(
            mean_per_hour(filter_by_curves(prices, ENERGY_CURVES), SERIES_KEYS)
        )
        .groupBy(
            *SERIES_KEYS, format_year_month(col("hour_start")).alias("calendar_month")
        )
        .agg(
            count("*").alias("n_hours"),
            _compute_max_profit(ordered_prices, capacity, efficiency_percent).alias(
                "profit"
            ),
        )
        .withColumn("profit", round_price(col("profit")))
    )
