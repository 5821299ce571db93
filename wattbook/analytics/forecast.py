"""Real-time price models that use only features available a day ahead.

Both train on the hours before a cutoff date and predict the hours from that date on, so their
output can also be used for holdout evaluation.
"""

from __future__ import annotations

import math
from datetime import date

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    coalesce,
    col,
    cos,
    count,
    count_if,
    exp,
    greatest,
    hour,
    least,
    lit,
    log1p,
    median,
    sin,
    when,
)

from wattbook.feeds import ANCILLARY_CURVES, NODE_KEYS, SPIKE_PRICE, STORED_HOUR_KEYS
from wattbook.functions.clock import start_of_day
from wattbook.operators.partitioning import prepare_skewed_join
from wattbook.operators.series import (
    energy_hours,
    filter_by_curves,
    filter_finite_prices,
)
from wattbook.scratch import materialize, materialize_with_metrics

# Premiums are scaled by the absolute day-ahead price, clamped to this range in dollars.
_SCALE_RANGE = (10.0, 1_000.0)
# Weight of the parent-level estimate during shrinkage, in pseudo-observations.
_PRIOR_WEIGHT = 5
_DAILY_HARMONICS = 3


def _clamp(value: Column, low: float, high: float) -> Column:
    return least(greatest(value, lit(low)), lit(high))


def _is_before_cutoff(cutoff: date) -> Column:
    return col("hour_start") < start_of_day(lit(cutoff))


def _estimate_premiums(node_stats: DataFrame) -> DataFrame:
    """Estimate the ``premium`` per node and hour of day using hierarchical shrinkage."""

    def sum_stats_by(*keys: str) -> DataFrame:
        return node_stats.groupBy(*keys).agg(
            *(F.sum(x).alias(x) for x in ("weight", "total"))
        )

    def shrink_to_prior(df: DataFrame, *keys: str) -> DataFrame:
        total = col("total") + _PRIOR_WEIGHT * col("premium")
        return df.select(
            *keys, (total / (col("weight") + _PRIOR_WEIGHT)).alias("premium")
        )

    # Small enough to broadcast: one row for each of the 24 hours of the day.
    global_premiums = broadcast(
        shrink_to_prior(sum_stats_by("hour").withColumn("premium", lit(0.0)), "hour")
    )
    market_premiums = shrink_to_prior(
        sum_stats_by("iso", "hour").join(global_premiums, "hour"), "iso", "hour"
    )
    return shrink_to_prior(
        node_stats.join(prepare_skewed_join(market_premiums), ["iso", "hour"]),
        *NODE_KEYS,
        "hour",
    )


def forecast_rtm(prices: DataFrame, cutoff: date) -> DataFrame:
    """Predict each real-time price as its day-ahead price plus the typical premium at that hour.

    A node's premium for an hour of day is its historical median, which is robust to spikes.
    It is shrunk towards the market premium, which is in turn shrunk towards the global premium,
    to handle nodes with little or no history. Each median is over one value per day.
    """
    hourly_prices = (
        energy_hours(prices).dropna(subset="dam").withColumn("hour", hour("hour_start"))
    )
    scale = _clamp(F.abs("dam"), *_SCALE_RANGE)
    observed_premium = when(
        _is_before_cutoff(cutoff), (col("rtm") - col("dam")) / scale
    )
    weight = count(observed_premium)
    node_stats = materialize(
        hourly_prices.groupBy(*NODE_KEYS, "hour").agg(
            weight.alias("weight"),
            (_clamp(median(observed_premium), -1.0, 1.0) * weight).alias("total"),
        )
    )
    predicted = F.round(col("dam") + col("premium") * scale, 6)
    return (
        hourly_prices.filter(~_is_before_cutoff(cutoff))
        .join(_estimate_premiums(node_stats), [*NODE_KEYS, "hour"])
        .select(
            *NODE_KEYS, *STORED_HOUR_KEYS, "dam", "rtm", predicted.alias("predicted")
        )
    )


def _build_spike_examples(prices: DataFrame, threshold: float) -> DataFrame:
    """Label node-hours with both energy prices and add ``reserve``, the market-hour's max ancillary price."""
    market_hour_keys = ["iso", *STORED_HOUR_KEYS]
    grouped_reserves = filter_finite_prices(
        filter_by_curves(prices, ANCILLARY_CURVES)
    ).groupBy(*market_hour_keys)
    return (
        energy_hours(prices)
        .dropna()
        .join(
            grouped_reserves.agg(F.max("price").alias("reserve")),
            market_hour_keys,
            "left",
        )
        .select(
            *NODE_KEYS,
            *STORED_HOUR_KEYS,
            "dam",
            "reserve",
            (col("rtm") >= threshold).alias("is_spike"),
        )
    )


def _build_spike_features(threshold: float) -> list[Column]:
    """Build scarcity features from day-ahead prices, reserve prices and hour-of-day Fourier terms."""
    dam = _clamp(col("dam") / threshold, 0.0, 2.0)
    reserve = log1p(_clamp(coalesce("reserve", lit(0.0)), 0.0, 10 * threshold))
    angle = hour("hour_start") * (2 * math.pi / 24)
    fourier_terms = [
        trig_fn(angle * k)
        for k in range(1, _DAILY_HARMONICS + 1)
        for trig_fn in (sin, cos)
    ]
    return [
        dam,
        dam * dam,
        reserve,
        col("reserve").isNull().cast("double"),
        *fourier_terms,
    ]


def spike_probabilities(
    prices: DataFrame, cutoff: date, threshold: float = SPIKE_PRICE
) -> DataFrame:
    """Predict the probability that a node-hour's real-time price reaches ``threshold``.

    Uses logistic regression, or a constant smoothed base rate if the training data lacks a class.
    """
    is_training = _is_before_cutoff(cutoff)
    examples, metrics = materialize_with_metrics(
        _build_spike_examples(prices, threshold),
        hours=count_if(is_training),
        spikes=count_if(is_training & col("is_spike")),
    )
    probability = lit((metrics["spikes"] + 1) / (metrics["hours"] + 2))
    if 0 < metrics["spikes"] < metrics["hours"]:
        features = _build_spike_features(threshold)
        training_data = examples.filter(is_training).select(
            array_to_vector(array(*features)).alias("features"),
            col("is_spike").cast("double").alias("label"),
        )
        model = LogisticRegression(regParam=1e-3, maxIter=25, tol=1e-5).fit(
            training_data
        )
        score = sum(
            float(weight) * x for weight, x in zip(model.coefficients, features)
        )
        probability = F.round(1 / (1 + exp(-(score + model.intercept))), 9)
    return examples.filter(~is_training).select(
        *NODE_KEYS, *STORED_HOUR_KEYS, "is_spike", probability.alias("probability")
    )
