"""Validate sketches, graph algorithms and models against brute-force results and holdout data."""

import math
import random
import statistics
from bisect import bisect_left, bisect_right
from datetime import date, datetime, timedelta
from itertools import accumulate, product

import numpy as np
import pytest
from pyspark.sql.functions import col, expr, format_string, lit, when

from tests.helpers import assert_same_rows, assert_same_table, collect_rows, run_sql
from tests.model import group_by_key
from wattbook.analytics.battery import compute_arbitrage_values
from wattbook.analytics.forecast import forecast_rtm, spike_probabilities
from wattbook.analytics.outliers import clip_outliers
from wattbook.analytics.shapes import cluster_daily_profiles
from wattbook.analytics.timeline import compute_rolling_stats
from wattbook.analytics.zones import compute_price_zones
from wattbook.feeds import PRICE_SCHEMA
from wattbook.operators.components import connected_components
from wattbook.queries import analytics
from wattbook.queries.analytics_sql import PRICE_ZONES
from wattbook.queries.common_sql import (
    HOURLY_MAX_PRICES,
    HOURLY_MEAN_PRICES,
    READINGS,
    VALID_HOURS,
)
from wattbook.sources.dataset import Dataset

CUTOFF = analytics.HOLDOUT_START_DATE


def make_hourly_prices(spark, series, start=datetime(2022, 10, 1)):
    """Build a day-ahead price DataFrame from each node's list of hourly prices."""
    rows = [
        ("dam", "east1", node, "202210", start + timedelta(hours=hour), 0, price)
        for node, prices in series.items()
        for hour, price in enumerate(prices)
    ]
    return spark.createDataFrame(rows, PRICE_SCHEMA)


def load_interval_prices(data_dir):
    sql = f"""WITH {READINGS} SELECT iso, node, strftime(date, '%Y%m'), list(price ORDER BY price)
              FROM readings WHERE feed = 'rtm' GROUP BY ALL"""
    rows = (tuple(row.values()) for row in run_sql(data_dir, sql).to_pylist())
    return {row[:3]: row[3] for row in rows}


def test_approx_quantiles_are_observed_prices_within_rank_error(spark, data_dir):
    groups = load_interval_prices(data_dir)
    result = collect_rows(analytics.approx_price_quantiles(spark, data_dir))
    assert sorted(row[:4] for row in result) == sorted(
        (*key, len(p)) for key, p in groups.items()
    )
    for row in result:
        prices, estimates = groups[row[:3]], row[4:]
        assert list(estimates) == sorted(estimates)
        for quantile, estimate in zip((0.05, 0.5, 0.95, 0.99), estimates):
            assert estimate in prices
            assert bisect_left(prices, estimate) <= (quantile + 0.005) * len(prices) + 1
            assert (
                bisect_right(prices, estimate) >= (quantile - 0.005) * len(prices) - 1
            )


def test_distinct_counts_are_within_five_percent(spark, data_dir):
    sql = f"""WITH {READINGS}
        SELECT feed, period, count(*), count(DISTINCT (iso, name)),
            count(DISTINCT (iso, name, date, repeated_hour_flag))
        FROM (SELECT *, unnest([year_month, 'all']) AS period FROM readings) GROUP BY ALL"""
    exact = sorted(tuple(row.values()) for row in run_sql(data_dir, sql).to_pylist())
    estimated = sorted(collect_rows(analytics.approx_feed_cardinality(spark, data_dir)))
    assert [row[:3] for row in estimated] == [row[:3] for row in exact]
    for estimate, expected in zip(estimated, exact):
        assert estimate[3:] == pytest.approx(expected[3:], rel=0.05, abs=2)


def compute_clipped_stats(prices):
    remaining, passes = prices, 0
    while passes < 10 and len(set(remaining)) > 1:
        mean, max_deviation = statistics.mean(remaining), 3.5 * statistics.pstdev(
            remaining
        )
        inliers = [price for price in remaining if abs(price - mean) <= max_deviation]
        if inliers == remaining:
            break
        remaining, passes = inliers, passes + 1
    counts = (len(prices), len(prices) - len(remaining), passes)
    return (*counts, statistics.mean(remaining), min(remaining), max(remaining))


def test_clipping_matches_brute_force(spark, data_dir):
    expected = [
        (*key, *compute_clipped_stats(prices))
        for key, prices in load_interval_prices(data_dir).items()
    ]
    assert_same_rows(analytics.clip_price_outliers(spark, data_dir), expected)


def test_clipping_handles_iteration_limit_and_constant_or_extreme_prices(spark):
    groups = {
        "ENDLESS": [1.0, 2.0] * 40 + [10.0**power for power in range(1, 14)],
        "FLAT": [0.1] * 3,
        "FLAT_AFTERWARDS": [0.7] * 30 + [500.0],
        "BOTH_ENDS": [float(n % 9) for n in range(200)] + [-900.0, 40.0, 900.0],
        "ONE_ABSURD": [float(n % 9) for n in range(200)] + [1e200, 90.0],
        "LARGEST": [1e308, 1e308],
        "BOTH_LARGEST": [-1e308, 1e308],
        "NEARLY_EQUAL": [1e9] * 50 + [1e9 + 0.001],
        "ZERO": [0.0, -0.0],
    }
    rows = [
        ("x", node, date(2022, 11, 1), price)
        for node in groups
        for price in groups[node]
    ]
    readings = spark.createDataFrame(
        rows, "iso string, node string, delivery_day date, price double"
    )
    assert_same_rows(
        clip_outliers(readings),
        [
            ("x", node, "202211", *compute_clipped_stats(prices))
            for node, prices in groups.items()
        ],
    )


def test_rolling_stats_are_unaffected_by_extreme_price_outside_window(spark):
    prices = [1e15, *(20.0 + hour % 3 / 100 for hour in range(20))]
    stats = (
        compute_rolling_stats(make_hourly_prices(spark, {"A": prices}), hours=5)
        .orderBy("hour_start")
        .collect()
    )
    for end, row in list(enumerate(stats, start=1))[1:]:
        window = prices[max(0, end - 5) : end]
        assert row.n_hours == len(window)
        assert row.mean_price == pytest.approx(statistics.fmean(window), rel=1e-12)
        assert row.stddev_price == pytest.approx(statistics.stdev(window), rel=1e-9)


def test_connected_components_of_long_shuffled_chains(spark):
    vertices = random.Random(1).sample(range(300), 300)
    chains = {
        ("a", 0): vertices[:200],
        ("a", 1): vertices[200:],
        ("b", 0): vertices[190:210],
    }
    edge_rows = [
        (scope, *pair)
        for (scope, _), chain in chains.items()
        for pair in zip(chain, chain[1:])
    ]
    edges = spark.createDataFrame(
        edge_rows * 2 + [("c", 1, 1)], "scope string, one int, other int"
    )
    assert_same_rows(
        connected_components(edges, ["scope"], ("one", "other")),
        [
            (scope, v, min(chain))
            for (scope, _), chain in chains.items()
            for v in sorted(chain)[1:]
        ],
    )


@pytest.mark.parametrize("seed", range(3))
def test_pruning_preserves_edges_for_sparse_borderline_and_identical_series(
    spark, tmp_path, seed
):
    rng, series = random.Random(seed), {}
    for node in range(60):
        offset = rng.choice((0, 0.5, 1, 1.51, 4, 4.25, 1e19))
        null_rate, outlier_rate = rng.choice((0, 0.05, 0.4, 0.7)), rng.choice(
            (0, 0.05, 0.1)
        )
        values = [
            hour - 30.1 + offset + 50 * (rng.random() < outlier_rate) * node
            for hour in range(80)
        ]
        series[f"N{node}"] = [
            None if rng.random() < null_rate else price for price in values
        ]
    series |= {f"COPY{n}": series[f"N{n // 2}"] for n in range(20)}
    series |= {name: [7.0] * 23 for name in ("SHORT1", "SHORT2")}
    prices = make_hourly_prices(spark, series)
    prices.toPandas().to_parquet(tmp_path / "stored_prices.parquet")
    assert_same_table(
        compute_price_zones(prices, block_nodes=16), run_sql(tmp_path, PRICE_ZONES)
    )


def test_edge_counts_are_exact_for_zone_of_2000_distinct_series(spark):
    node_index = col("id") % 2_000
    prices = spark.range(2_000 * 24).select(
        lit("dam").alias("curve"),
        lit("east1").alias("iso"),
        format_string("N%04d", node_index).alias("node"),
        expr("make_timestamp_ntz(2022, 10, 1, id div 2000, 0, 0)").alias("hour_start"),
        lit(0).alias("repeated_hour_flag"),
        (node_index / 2_000).alias("price"),
    )
    expected = [
        ("east1", f"N{n:04}", min(n, 1_000) + min(1_999 - n, 1_000), "N0000", 2_000)
        for n in range(2_000)
    ]
    assert_same_rows(compute_price_zones(prices), expected)


def test_battery_arbitrage_matches_brute_force(spark):
    def compute_max_profit(prices):
        return max(
            sum(
                price * (-1, 0, 0.85)[1 - action]
                for price, action in zip(prices, schedule)
            )
            for schedule in product((-1, 0, 1), repeat=len(prices))
            if sum(schedule) == 0
            and all(0 <= charge <= 4 for charge in accumulate(schedule))
        )

    rng = random.Random(4)
    series = {
        f"N{n}": [round(rng.uniform(-40, 90), 2) for _ in range(9)] for n in range(5)
    }
    series |= {
        "FULL": [1.0] * 5 + [50.0] * 5,
        "NEGATIVE": [-10.0] * 4,
        "SINGLE": [-5.0],
    }
    assert_same_rows(
        compute_arbitrage_values(make_hourly_prices(spark, series)).select(
            "node", "n_hours", "profit"
        ),
        [
            (node, len(prices), float(compute_max_profit(prices)))
            for node, prices in series.items()
        ],
    )


def test_monthly_battery_arbitrage_matches_dynamic_programming(spark, data_dir):
    sql = f"""WITH {HOURLY_MEAN_PRICES}, {VALID_HOURS}
        SELECT curve, iso, node, strftime(hour_start, '%Y%m'), list(price ORDER BY hour_no)
        FROM real_hours WHERE curve IN ('dam', 'rtm') GROUP BY ALL"""
    expected = []
    for *group_key, prices in (
        row.values() for row in run_sql(data_dir, sql).to_pylist()
    ):
        max_profit = {0: 0}
        for micros in (round(price * 10**6) for price in prices):
            cash_flows = {0: 0, 1: -100 * micros, -1: 85 * micros}
            max_profit = {
                charge: max(
                    max_profit.get(charge - action, -math.inf) + cash_flows[action]
                    for action in cash_flows
                )
                for charge in range(5)
            }
        expected.append((*group_key, len(prices), (max_profit[0] + 50) // 100 / 10**6))
    assert_same_rows(analytics.battery_arbitrage_value(spark, data_dir), expected)


def test_clusters_are_compact_and_report_distance_to_centroid(spark, sample_dir):
    sql = f"""WITH {HOURLY_MAX_PRICES} SELECT iso, node, hour(hour_start) AS hour, avg(price) AS price
              FROM hours WHERE curve = 'dam' GROUP BY ALL"""
    means = (
        run_sql(sample_dir, sql)
        .to_pandas()
        .pivot(index=["iso", "node"], columns="hour")
        .dropna()
    )
    result = (
        analytics.node_shape_clusters(spark, sample_dir)
        .toPandas()
        .set_index(["iso", "node"])
    )
    assert sorted(result.index) == sorted(means.index)

    values = means.loc[result.index].to_numpy()
    labels = result.cluster.to_numpy()
    profiles = (values - values.mean(1, keepdims=True)) / values.std(1, keepdims=True)
    assert set(labels) == {0, 1, 2, 3}
    centroids = np.array([profiles[labels == cluster].mean(0) for cluster in range(4)])
    distances = np.linalg.norm(profiles[:, None] - centroids, axis=2)
    assert result.distance.to_numpy() == pytest.approx(
        distances[range(len(labels)), labels], abs=1e-6
    )
    assert (distances.argmin(1) == labels).mean() >= 0.95
    assert (result.distance**2).sum() <= ((profiles - profiles.mean(0)) ** 2).sum() / 2


@pytest.mark.parametrize("shapes", [0, 1, 3, 4])
def test_cluster_count_matches_distinct_profile_count(spark, shapes):
    series = {"FLAT": [0.1] * 72, "PARTIAL": [1.0, 2.0]}
    for peak in range(shapes):
        copies = 40 if peak == 0 else 1
        series |= {
            f"{peak}_{n}": [float(hour == peak) for hour in range(24)]
            for n in range(copies)
        }
    rows = cluster_daily_profiles(make_hourly_prices(spark, series)).collect()
    assert len(rows) == len(series) - 2
    assert len(group_by_key((row.cluster, row.node) for row in rows)) == shapes
    assert all(row.distance < 1e-9 for row in rows)


def test_forecast_outperforms_day_ahead_baseline_on_holdout(spark, sample_dir):
    predictions = analytics.rtm_price_forecast(spark, sample_dir).toPandas()
    sql = f"""WITH {HOURLY_MAX_PRICES}
              SELECT 1 FROM hours WHERE curve = 'dam' AND hour_start >= '{CUTOFF}'"""
    assert len(predictions) == len(run_sql(sample_dir, sql))
    assert np.isfinite(predictions.predicted).all()
    errors = (
        predictions[["predicted", "dam"]].sub(predictions.rtm, axis=0).abs().median()
    )
    assert errors.predicted <= 0.8 * errors.dam


def test_spike_classifier_meets_minimum_auc_on_holdout(spark, sample_dir):
    predictions = analytics.rtm_spike_classifier(spark, sample_dir).toPandas()
    assert predictions.probability.between(0, 1).all()
    n_pos = predictions.is_spike.sum()
    n_neg = (~predictions.is_spike).sum()
    u_stat = (
        predictions.probability.rank()[predictions.is_spike].sum()
        - n_pos * (n_pos + 1) / 2
    )
    assert u_stat / (n_pos * n_neg) >= 0.7


@pytest.mark.parametrize("predict", [forecast_rtm, spike_probabilities])
def test_models_do_not_leak_future_prices(spark, sample_dir, predict):
    prices = Dataset(spark, sample_dir).stored_prices()
    day = col("hour_start").cast("date")
    target_day = CUTOFF + timedelta(days=1)
    is_future = (day > target_day) | ((col("curve") == "rtm") & (day >= CUTOFF))
    perturbed = prices.withColumn(
        "price", col("price") + when(is_future, 500).otherwise(0)
    )
    expected, actual = (
        predict(df, CUTOFF).where(day == target_day) for df in (prices, perturbed)
    )
    assert_same_rows(actual.drop("rtm", "is_spike"), expected.drop("rtm", "is_spike"))


def test_models_fall_back_to_defaults_without_training_data(spark):
    dam = make_hourly_prices(spark, {"NEW": [30.0, 1e308]}, start=datetime(2022, 11, 1))
    prices = dam.union(dam.withColumn("curve", lit("rtm")))
    assert_same_rows(
        forecast_rtm(prices, CUTOFF).select("predicted"), [(30.0,), (1e308,)]
    )
    assert_same_rows(
        spike_probabilities(prices, CUTOFF).select("probability"), [(0.5,)] * 2
    )
