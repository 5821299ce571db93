"""Compare queries with their DuckDB reference SQL on the sample and edge-case datasets."""

import pytest

from tests.helpers import assert_same_table, run_sql
from wattbook.queries import (
    analytics,
    analytics_sql,
    files,
    files_sql,
    quality,
    quality_sql,
    steps,
    steps_sql,
    streams,
    streams_sql,
    transforms,
    transforms_sql,
)

SQL_BY_QUERY = {
    transforms.dam_transform: transforms_sql.DAM_HOURS,
    transforms.as_transform: transforms_sql.ANCILLARY_HOURS,
    transforms.rtm_transform: transforms_sql.RTM_HOURS,
    transforms.dam_monthly_merge: transforms_sql.MERGED_DAM_PRICES,
    transforms.as_monthly_merge: transforms_sql.MERGED_ANCILLARY_PRICES,
    transforms.rtm_monthly_merge: transforms_sql.MERGED_RTM_PRICES,
    transforms.dam_upsert_latest: transforms_sql.CURRENT_DAM_PRICES,
    transforms.rtm_corrected_hourly: transforms_sql.CORRECTED_RTM_HOURS,
    transforms.price_revision_history: transforms_sql.DAM_PRICE_VERSIONS,
    transforms.rtm_known_at_dam_arrival: transforms_sql.RTM_ASOF_DAM_ARRIVAL,
    files.report_manifest: files_sql.REPORT_MANIFEST,
    files.raw_object_digests: files_sql.OBJECT_DIGESTS,
    files.days_to_rerun: files_sql.DAYS_TO_RERUN,
    files.export_monthly_series: files_sql.EXPORTED_SERIES,
    quality.daily_partition_coverage: quality_sql.DAILY_COVERAGE,
    quality.raw_row_quarantine: quality_sql.QUARANTINED_ROWS,
    quality.as_incomplete_hours: quality_sql.INCOMPLETE_ANCILLARY_HOURS,
    quality.rtm_interval_completeness: quality_sql.INTERVAL_COMPLETENESS,
    quality.clock_change_audit: quality_sql.CLOCK_AUDIT,
    quality.late_arrival_report: quality_sql.LATE_ARRIVALS,
    quality.node_roster_changes: quality_sql.ROSTER_CHANGES,
    quality.monthly_partition_coverage: quality_sql.MONTHLY_COVERAGE,
    quality.freshness_report: quality_sql.FRESHNESS,
    quality.series_gaps: quality_sql.SERIES_GAPS,
    quality.conflicting_prices: quality_sql.CONFLICTING_PRICES,
    quality.as_hub_consistency: quality_sql.HUB_CONSISTENCY,
    quality.refile_by_delivery_month: quality_sql.REPARTITIONED_MONTHS,
    analytics.prices_to_utc: analytics_sql.PRICES_IN_UTC,
    analytics.rolling_price_stats: analytics_sql.ROLLING_STATS,
    analytics.price_spike_episodes: analytics_sql.SPIKE_EPISODES,
    analytics.fill_missing_hours: analytics_sql.FILLED_HOURS,
    analytics.hourly_price_matrix: analytics_sql.PRICE_MATRIX,
    analytics.dam_rtm_daily_spread: analytics_sql.DAILY_SPREAD,
    analytics.peak_offpeak_monthly: analytics_sql.BLOCK_AVERAGES,
    analytics.price_rollup: analytics_sql.CALENDAR_ROLLUP,
    analytics.top_price_hours: analytics_sql.TOP_HOURS,
    analytics.node_hub_basis: analytics_sql.HUB_BASIS,
    analytics.rtm_on_dam_regression: analytics_sql.HEDGE_RATIOS,
    analytics.price_zone_components: analytics_sql.PRICE_ZONES,
    streams.stream_dam_merge: transforms_sql.MERGED_DAM_PRICES,
    streams.stream_rtm_hourly: streams_sql.RTM_HOUR_SUMMARIES,
    streams.stream_as_complete_hours: streams_sql.COMPLETE_CURVE_HOURS,
    streams.stream_latest_price: streams_sql.LATEST_PRICES,
    streams.stream_spread_alerts: streams_sql.SPREAD_ALERTS,
    steps.scan_manifest: steps_sql.OUTPUT_FILES,
    steps.scan_binary: steps_sql.REPORT_BYTES,
    steps.file_date_from_key: steps_sql.KEY_DATES,
    steps.filter_files_for_day: steps_sql.FILES_OF_DAY,
    steps.first_file_per_day: steps_sql.FIRST_FILES,
    steps.union_by_name: steps_sql.UNIONED_FEEDS,
    steps.derive_columns: steps_sql.DERIVED_COLUMNS,
    steps.drop_null_rows: steps_sql.ROWS_WITHOUT_NULLS,
    steps.hourly_mean: steps_sql.HOURLY_MEANS,
    steps.complete_hours: steps_sql.COMPLETE_SERVICE_MEANS,
    steps.pivot_services: steps_sql.PIVOTED_SERVICES,
    steps.unpivot_curves: streams_sql.COMPLETE_CURVE_HOURS,
    steps.fan_out_hubs: steps_sql.HOURS_AT_HUBS,
    steps.days_to_month: steps_sql.PRICES_BY_MONTH,
    steps.distinct_rows: steps_sql.DISTINCT_ROWS,
    steps.union_distinct: steps_sql.OLD_AND_NEW_ROWS,
    steps.output_key: steps_sql.OUTPUT_KEYS,
    steps.sort_table: transforms_sql.ANCILLARY_HOURS,
    steps.sort_within_series: steps_sql.ROW_POSITIONS,
}


@pytest.mark.parametrize("query", SQL_BY_QUERY, ids=lambda query: query.__name__)
def test_query_matches_reference_sql(spark, data_dir, query):
    assert_same_table(query(spark, data_dir), run_sql(data_dir, SQL_BY_QUERY[query]))


def test_sort_table_orders_rows_by_hour(spark, data_dir):
    hours = [
        (row.date, row.repeated_hour_flag)
        for row in steps.sort_table(spark, data_dir).collect()
    ]
    assert hours == sorted(hours)
