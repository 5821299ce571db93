"""Test column expressions for object keys, market time conversion and price arithmetic."""

import math
from datetime import date, datetime, timedelta, timezone
from zoneinfo import ZoneInfo

import pytest
from hypothesis import example, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, explode, lit, rand

from tests import model
from tests.helpers import collect_rows
from wattbook.feeds import MARKET_ZONE
from wattbook.functions import clock, keys
from wattbook.functions.delivery import parse_numeric_cell
from wattbook.functions.prices import is_priced, mean_price, round_price


def assert_maps(spark, function, cases, data_type="string"):
    inputs = spark.createDataFrame([(value,) for value in cases], f"value {data_type}")
    results = [
        result for (result,) in collect_rows(inputs.select(function(col("value"))))
    ]
    assert dict(zip(cases, results)) == cases


def test_key_date_prefers_underscore_over_dot_delimited_date(spark):
    cases = {
        "00012331/rpt.00012331.0000.20221105.120000.prices.zip": date(2022, 11, 5),
        "00012331/rpt.00012331.0000.20221130.1.p_20221231_0000.zip": date(2022, 12, 31),
        "00012331/rpt.00012331.0000.20221130.1.p_20221331_0000.zip": None,
        "00012331/prices_202402281_20240229_20240301_.csv": date(2024, 2, 29),
        "00012331/readme.txt": None,
        "a.b.c.notadate.csv": None,
        "a.b.c.20221105": None,
        "a.b.c.2022115.csv": None,
        "a.b.c.2022.csv": None,
    }
    assert_maps(spark, keys.key_date, cases)


def test_output_key_requires_path_safe_node_name(spark):
    def build_key(node):
        return keys.output_key(lit("dam"), lit("east1"), node, lit("202211"))

    valid_cases = {
        node: f"actuals/dam/east1/{node}/2022/{node}_dam_202211.csv.gz"
        for node in ("007", "é" * 100)
    }
    assert_maps(
        spark,
        build_key,
        valid_cases | dict.fromkeys(("", ".", "..", "a/b", "a\\b", "é" * 101)),
    )


def test_monthly_key_requires_consistent_path_and_filename(spark):
    cases = {
        "actuals/dam/x/A.*/2022/A.*_dam_202211.csv.gz": True,
        "actuals/dam/x/A.*/2022/AB_dam_202211.csv.gz": False,
        "actuals/dam/x/A/2022/A_rtm_202211.csv.gz": False,
        "actuals/dam/x/A/2023/A_dam_202211.csv.gz": False,
        "actuals/dam/x/A/2022/A_dam_202213.csv.gz": False,
        "actuals/dam/x/A/2022/11/A_dam_202211.csv.gz": False,
        "tmp/actuals/dam/x/A/2022/A_dam_202211.csv.gz": False,
    }
    assert_maps(spark, keys.is_monthly_key, cases)


def test_canonical_key_replaces_root_and_drops_extra_subdirectories(spark):
    cases = {
        "tmp/dam/x/N/2022/11/f.csv.gz": "actuals/dam/x/N/2022/f.csv.gz",
        "a/b/c/f.csv.gz": None,
    }
    assert_maps(spark, keys.canonical_key, cases)


def test_invalid_numeric_cells_parse_to_null(spark):
    prices = {"-3.5": -3.5, " 1e2": 100.0, ".5": 0.5} | dict.fromkeys(
        ("1d", "0x1p3", "NaN", "TBD", "")
    )
    assert_maps(spark, lambda cell: parse_numeric_cell(cell, "double"), prices)
    hours = {"07": 7, "2.0": 2, "2.5": None, "99999999999": None, "NA": None}
    assert_maps(spark, lambda cell: parse_numeric_cell(cell, "int"), hours)


def test_is_priced_accepts_only_finite_values(spark):
    cases = {
        0.0: True,
        -1e308: True,
        math.inf: False,
        -math.inf: False,
        math.nan: False,
    }
    assert_maps(spark, is_priced, cases, "double")


def test_market_time_conversion_matches_zoneinfo_over_two_years(spark):
    start_seconds = int(datetime(2022, 1, 1, 6, tzinfo=timezone.utc).timestamp())
    expected = {
        (datetime(2022, 1, 1) + timedelta(hours=hour), flag): None
        for hour in range(2 * 8760)
        for flag in (0, 1)
    }
    for instant in range(start_seconds, start_seconds + 2 * 8760 * 3600, 3600):
        local_time = datetime.fromtimestamp(instant, ZoneInfo(MARKET_ZONE))
        expected[local_time.replace(tzinfo=None), local_time.fold] = instant

    hours = spark.createDataFrame(list(expected), "start timestamp_ntz, flag int")
    converted = hours.withColumn(
        "instant", clock.market_hour_to_unix_seconds(col("start"), col("flag"))
    )
    assert {
        (start, flag): instant for start, flag, instant in collect_rows(converted)
    } == expected

    valid_hours, instant = converted.dropna(), col("instant")
    round_trip = valid_hours.select(
        clock.unix_seconds_to_market_time(instant),
        clock.repeated_hour_flag(instant),
        instant,
    )
    assert collect_rows(round_trip) == collect_rows(valid_hours)


@settings(max_examples=10, deadline=None, database=None)
@given(st.lists(st.integers(-(10**10), 10**10), min_size=1, max_size=40))
@example([10_000] + [20_370_000] * 31)
@example([-1, 0])
def test_mean_price_is_exact_in_any_row_order(spark, micros):
    prices = [value / 1e6 for value in micros]
    orders = (prices, sorted(prices), sorted(prices, reverse=True))
    rows = [(index, price) for index, order in enumerate(orders) for price in order]
    means = spark.createDataFrame(rows, "order int, price double").groupBy("order")
    means = means.agg(round_price(mean_price(col("price"))))
    assert {mean for _, mean in collect_rows(means)} == {model.mean(prices)}


def test_round_price_fast_path_matches_decimal_rounding(spark):
    magnitude = F.pow(10, col("id") % 22 - 8)
    unrounded = (rand(1) - 0.5) * magnitude
    tie_candidate = F.round((rand(2) - 0.5) * magnitude, 7)
    prices = spark.range(200_000).select(
        explode(array(unrounded, tie_candidate)).alias("price")
    )
    actual = round_price(col("price"))
    expected = F.round("price", 6)
    assert prices.filter(actual.cast("string") != expected.cast("string")).isEmpty()


def test_mean_price_handles_extreme_values(spark):
    prices = spark.createDataFrame([(1e305,), (3e305,)], "price double")
    assert prices.agg(round_price(mean_price(col("price")))).first()[
        0
    ] == pytest.approx(2e305)
