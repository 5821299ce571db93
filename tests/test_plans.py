"""Test physical plan properties that affect query scalability."""

import re
from datetime import date

import pytest

from tests.helpers import write_files
from tests.reports import make_report
from wattbook.feeds import AS
from wattbook.plans.publish import publish
from wattbook.queries import analytics, files, quality, steps, transforms

EXPECTED_SHUFFLES = {
    transforms.dam_transform: 0,
    transforms.rtm_transform: 1,
    transforms.as_transform: 2,
    transforms.rtm_corrected_hourly: 2,
    quality.late_arrival_report: 1,
    quality.freshness_report: 1,
    quality.series_gaps: 2,
    analytics.prices_to_utc: 0,
    analytics.dam_rtm_daily_spread: 2,
    analytics.top_price_hours: 2,
    analytics.rolling_price_stats: 3,
    analytics.fill_missing_hours: 1,
}


@pytest.fixture
def plan_of(spark, sample_dir, capsys):
    def explain(query):
        query(spark, sample_dir).explain("formatted")
        return capsys.readouterr().out

    return explain


@pytest.mark.parametrize("query", EXPECTED_SHUFFLES, ids=lambda query: query.__name__)
def test_row_queries_run_in_jvm_with_expected_shuffle_count(plan_of, query):
    plan = plan_of(query)
    assert not re.search("Python|Arrow|Cartesian|NestedLoop|SinglePartition", plan)
    assert (
        len(re.findall(r"^\(\d+\) Exchange", plan, re.MULTILINE))
        == EXPECTED_SHUFFLES[query]
    )


def test_unused_columns_are_pruned(plan_of):
    (columns,) = re.findall("ReadSchema: (.*)", plan_of(transforms.rtm_transform))
    assert not re.search(
        "report_id|received_at|partition_date|delivery_interval", columns
    )


def test_spike_filters_are_pushed_down(plan_of):
    (filters,) = re.findall(
        "PushedFilters: (.*)", plan_of(analytics.price_spike_episodes)
    )
    assert (
        "EqualTo(curve,rtm)" in filters and "GreaterThanOrEqual(price,100.0)" in filters
    )


def test_top_hours_applies_partial_window_limit_before_shuffle(plan_of):
    assert "row_number(), 10, Partial" in plan_of(analytics.top_price_hours)


@pytest.mark.parametrize(
    "query", [files.ingest_counts, steps.scan_gzip_csv, steps.days_to_month]
)
def test_codegen_methods_stay_under_jit_size_limit(spark, sample_dir, capsys, query):
    spark.conf.set("spark.sql.adaptive.enabled", False)
    try:
        query(spark, sample_dir).explain("codegen")
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", True)
    sizes = re.findall(r"maxMethodCodeSize:(\d+)", capsys.readouterr().out)
    assert max(map(int, sizes)) < 8_000


def test_merge_and_write_share_one_shuffle_of_materialized_hours(
    spark, tmp_path, monkeypatch, capsys
):
    monkeypatch.setattr(
        "wattbook.sinks.objects._in_every_task", lambda df, _: df.explain()
    )
    reports = write_files(
        tmp_path / "in", make_report(AS, date(2022, 11, 6), ("RRS", 1))
    )
    publish(spark, reports, str(tmp_path / "out"))
    plan = capsys.readouterr().out
    assert re.findall(r"Exchange (\w+\(\w+)", plan) == ["hashpartitioning(output_key"]
    assert not re.search("Window|ancillary_type", plan)


def test_forecast_does_not_shuffle_node_rows_by_hour_of_day_alone(spark, plan_of):
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    try:
        plan = plan_of(analytics.rtm_price_forecast)
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    shuffle_inputs = re.findall(
        r"Input \S+ (.*)\nArguments: hashpartitioning\(hour#\d+, \d", plan
    )
    assert shuffle_inputs and not any("node" in columns for columns in shuffle_inputs)
