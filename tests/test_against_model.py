"""Compare the file-reading queries with the brute-force reference model."""

from collections import Counter
from datetime import date, datetime

import pytest

from tests import model
from tests.helpers import assert_same_rows, collect_rows, run_sql
from wattbook.queries import files, publishing, steps, streams, transforms
from wattbook.queries.common_sql import READINGS


@pytest.fixture(scope="session")
def reports(data_dir):
    return [report for report in model.load_reports(data_dir) if report.feed]


@pytest.fixture(scope="session")
def published(data_dir):
    return model.load_published_rows(data_dir)


def select_feed_reports(reports, feed):
    return model.select_daily_reports(
        report for report in reports if report.feed == feed
    )


def test_dam_daily(spark, data_dir, reports):
    expected = [
        (report.iso, report.day(), hour[0], name, price, hour[1])
        for report in select_feed_reports(reports, "dam")
        for name, hour, _, price in report.readings
    ]
    assert_same_rows(publishing.dam_daily(spark, data_dir), expected)


def test_as_daily(spark, data_dir, reports):
    hours = model.group_by_key(
        ((report.iso, report.day(), start, flag), (curve, price))
        for report in select_feed_reports(reports, "as")
        for (curve, _, hub, _), rows in model.compute_prices([report]).items()
        for start, flag, price in rows
        if hub == model.HUBS[0]
    )
    expected = [
        (*hour, *(price for _, price in sorted(cells))) for hour, cells in hours.items()
    ]
    assert_same_rows(publishing.as_daily(spark, data_dir), expected)


def test_rtm_daily(spark, data_dir, reports):
    expected = [
        (
            report.iso,
            report.day(),
            row.delivery_date,
            *row[2:5],
            row.price,
            row.dst_flag,
        )
        for report in select_feed_reports(reports, "rtm")
        for _, row in report.rows
    ]
    assert_same_rows(publishing.rtm_daily(spark, data_dir), expected)


@pytest.mark.parametrize(
    ("feed", "query", "compare"),
    [
        ("dam", publishing.dam_publish, tuple),
        ("as", publishing.as_publish, model.rounded),
        ("rtm", publishing.rtm_publish, model.rounded),
    ],
)
def test_publish_single_feed(spark, data_dir, reports, published, feed, query, compare):
    merged = model.merged(
        published, model.build_monthly_rows(select_feed_reports(reports, feed)), compare
    )
    assert_same_rows(query(spark, data_dir), model.add_row_numbers(merged))


def test_rtm_publish_all_files(spark, data_dir, reports):
    reports_by_day = model.group_reports_by_day(
        (report for report in reports if report.feed == "rtm"), lag=0
    )
    merged = model.merged(
        {}, model.build_monthly_rows(sum(reports_by_day.values(), []), lag=0)
    )
    assert_same_rows(
        publishing.rtm_publish_all_files(spark, data_dir), model.add_row_numbers(merged)
    )


def test_publish_all_feeds(spark, data_dir, reports, published):
    written = model.merged(
        published, model.build_monthly_rows(model.select_daily_reports(reports))
    )
    expected = []
    for key, rows in (published | written).items():
        status = (
            "created"
            if key not in published
            else "merged" if key in written else "untouched"
        )
        n_rows_before = len(published.get(key, []))
        expected.append(
            (
                key,
                status,
                n_rows_before,
                len(rows),
                *model.get_min_max(map(model.rounded, rows)),
            )
        )
    assert_same_rows(publishing.publish_all_feeds(spark, data_dir), expected)


def test_nightly_run(spark, data_dir, reports, published):
    arrived = [
        report for report in reports if report.modified_at <= datetime(2022, 11, 7)
    ]
    new_rows = model.build_monthly_rows(
        model.select_daily_reports(r for r in arrived if r.day() == date(2022, 11, 6))
    )
    expected = [
        (key, *row)
        for key, rows in new_rows.items()
        for row in {*map(model.rounded, rows)}
        - {*map(model.rounded, published.get(key, []))}
    ]
    assert expected
    assert_same_rows(publishing.nightly_run(spark, data_dir), expected)


def test_backfill_date_range(spark, data_dir, reports):
    in_range = [
        r
        for r in model.select_daily_reports(reports)
        if date(2022, 11, 6) <= r.day() <= date(2023, 1, 1)
    ]
    table = model.merged({}, model.compute_prices(in_range))
    expected = [(*series, *row) for series, rows in table.items() for row in rows]
    assert_same_rows(publishing.backfill_date_range(spark, data_dir), expected)


def test_backfill_day_list(spark, data_dir, reports):
    outcomes = {}
    for key, (report, *_) in model.group_reports_by_day(reports).items():
        status = (
            "unreadable"
            if report.reason
            else "loaded" if report.readings else "no_rows"
        )
        outcomes[key] = (report.object_key, status, len(report.readings))
    expected = [
        (iso, feed, day, *outcomes.get((iso, feed, day), (None, "no_file", 0)))
        for iso in {report.iso for report in model.load_reports(data_dir)}
        for feed in model.HEADERS
        for day in publishing.RERUN_DAYS
    ]
    assert_same_rows(publishing.backfill_day_list(spark, data_dir), expected)


def test_backfill_resume(spark, data_dir, reports):
    expected = [
        (*series, len(rows), len({row[:2] for row in rows}), *model.get_min_max(rows))
        for series, rows in model.merged(
            {}, model.compute_prices(model.select_daily_reports(reports))
        ).items()
    ]
    assert_same_rows(publishing.backfill_resume(spark, data_dir), expected)


def test_stream_report_ingest(spark, data_dir, reports):
    merged = model.merged(
        {}, model.build_monthly_rows(model.select_daily_reports(reports))
    )
    expected = [(key, *row) for key, rows in merged.items() for row in rows]
    assert_same_rows(streams.stream_report_ingest(spark, data_dir), expected)


@pytest.mark.parametrize(
    "query", [streams.stream_merge_published, streams.incremental_ingest]
)
def test_ingest_merges_into_published_history(
    spark, data_dir, reports, published, query
):
    merged = published | model.merged(
        published, model.build_monthly_rows(model.select_daily_reports(reports))
    )
    existing_rows = {
        (key, *model.rounded(row)) for key, rows in published.items() for row in rows
    }
    rows = {(key, *model.rounded(row)) for key, rows in merged.items() for row in rows}
    assert_same_rows(
        query(spark, data_dir), [(*row, row in existing_rows) for row in rows]
    )


def test_publish_from_stored_days(spark, data_dir, reports, published):
    merged = model.merged(
        published, model.build_monthly_rows(model.select_daily_reports(reports))
    )
    assert_same_rows(
        publishing.publish_from_stored_days(spark, data_dir),
        model.add_row_numbers(merged),
    )


def test_transform_plain_reports(spark, data_dir, reports):
    expected = [
        (report.iso, report.object_key, *row)
        for report in reports
        for row in model.transform_report(report)
    ]
    assert_same_rows(files.transform_plain_reports(spark, data_dir), expected)


def test_monthly_file_lineage(spark, data_dir, reports):
    written_at = {
        row["object_key"]: row["modified_at"]
        for row in model.load_output_objects(data_dir)
    }
    lineage = [
        (key, report, {row[:2] for row in rows})
        for report in model.select_daily_reports(reports)
        for key, rows in model.build_monthly_rows([report]).items()
    ]
    source_counts = Counter((key, hour) for key, _, hours in lineage for hour in hours)
    expected = [
        (
            *(key, report.iso, report.object_key, report.day(), len(hours)),
            sum(source_counts[key, hour] > 1 for hour in hours),
            report.modified_at > written_at[key] if key in written_at else None,
        )
        for key, report, hours in lineage
    ]
    assert_same_rows(files.monthly_file_lineage(spark, data_dir), expected)


def test_as_transform_all_services_matches_complete_hour_means(spark, data_dir):
    means = collect_rows(steps.complete_hours(spark, data_dir))
    codes = ["NSPIN", "REGDN", "REGUP", "RRS"]
    priced_services = run_sql(
        data_dir, f"WITH {READINGS} SELECT name FROM readings WHERE feed = 'as'"
    )
    codes += sorted(set(priced_services["name"].to_pylist()) - set(codes))
    hours = model.group_by_key(
        ((iso, day, *hour_key), (code, mean))
        for iso, day, code, *hour_key, mean in means
    )
    expected = [(*hour, *map(dict(cells).get, codes)) for hour, cells in hours.items()]
    assert_same_rows(transforms.as_transform_all_services(spark, data_dir), expected)


@pytest.mark.parametrize(
    ("query", "endings"),
    [
        (files.land_raw_reports, (".csv", ".zip")),
        (steps.scan_csv, ".csv"),
        (steps.scan_zip_csv, ".zip"),
    ],
)
def test_raw_rows(spark, data_dir, reports, query, endings):
    expected = [
        (report.iso, report.object_key, report.feed, member, *row)
        for report in reports
        if report.object_key.endswith(endings)
        for member, row in report.rows
    ]
    assert_same_rows(query(spark, data_dir), expected)


def test_scan_reports(spark, data_dir, reports):
    expected = [
        (report.iso, report.object_key, report.feed, member, *row)
        for report in model.select_daily_reports(reports)
        for member, row in report.rows
    ]
    assert_same_rows(steps.scan_reports(spark, data_dir), expected)


def test_scan_skip_corrupt(spark, data_dir, reports):
    scanned = [
        report for report in reports if report.object_key.endswith((".csv", ".zip"))
    ]
    expected = [(r.iso, r.object_key, r.reason, len(r.rows)) for r in scanned]
    assert_same_rows(steps.scan_skip_corrupt(spark, data_dir), expected)


def test_inferred_schema_scan_preserves_rows_and_columns(spark, data_dir):
    csvs = {
        (report.iso, report.object_key, member): content
        for report in model.load_reports(data_dir)
        for member, content in report.csvs.items()
    }
    df = files.scan_reports_inferred_schema(spark, data_dir)
    assert set(df.columns[3:]) == {
        name for header, _ in csvs.values() for name in header
    }
    row_counts = Counter({source: len(lines) for source, (_, lines) in csvs.items()})
    assert Counter(row[:3] for row in collect_rows(df)) == row_counts


def test_rejected_report_files(spark, data_dir, reports):
    rows = collect_rows(files.rejected_report_files(spark, data_dir))
    assert all(message for *_, message in rows)
    assert_same_rows(
        [row[:-1] for row in rows],
        [
            (r.iso, r.object_key, r.feed, len(r.content), r.reason)
            for r in reports
            if r.reason
        ],
    )


def test_report_header_drift(spark, data_dir, reports):
    drift_records = set()
    for report in reports:
        expected_columns = set(filter(None, model.HEADERS[report.feed].split(",")))
        for header, _ in report.csvs.values():
            for name in expected_columns.symmetric_difference(header):
                drift = "missing" if name in expected_columns else "extra"
                drift_records.add(
                    ((report.iso, report.feed, name, drift), report.object_key)
                )
    expected = [
        (*drift, len(keys), min(keys))
        for drift, keys in model.group_by_key(drift_records).items()
    ]
    assert_same_rows(files.report_header_drift(spark, data_dir), expected)


def test_ingest_counts(spark, data_dir, reports):
    loaded_counts = {}
    for key, (report, *_) in model.group_reports_by_day(reports).items():
        columns = {name for header, _ in report.csvs.values() for name in header}
        loaded_counts[key] = (len(report.rows), len(report.readings), len(columns))
    file_sizes = model.group_by_key(
        ((r.iso, r.feed, r.day()), len(r.content)) for r in reports
    )
    expected = [
        (
            *key[:2],
            str(key[2] or "undated"),
            len(sizes),
            sum(sizes),
            *loaded_counts.get(key, (0, 0, 0)),
        )
        for key, sizes in file_sizes.items()
    ]
    assert_same_rows(files.ingest_counts(spark, data_dir), expected)


def test_ignored_report_diff(spark, data_dir, reports):
    expected = []
    for (iso, feed, day), (first, *ignored) in model.group_reports_by_day(
        reports
    ).items():
        loaded_keys = {reading[:3] for reading in first.readings}
        for report in ignored:
            readings = set(report.readings)
            unmatched = readings - set(first.readings)
            n_changed = sum(reading[:3] in loaded_keys for reading in unmatched)
            counts = (
                len(readings) - len(unmatched),
                n_changed,
                len(unmatched) - n_changed,
            )
            expected.append(
                (iso, report.object_key, feed, day, first.object_key, *counts)
            )
    assert_same_rows(files.ignored_report_diff(spark, data_dir), expected)


def test_publish_reconciliation(spark, data_dir, reports, published):
    recomputed = model.build_monthly_rows(model.select_daily_reports(reports))
    expected = []
    for key in published | recomputed:
        target, source = (
            {*map(model.rounded, side.get(key, []))} for side in (published, recomputed)
        )
        hours = {row[:2] for row in target}
        n_changed = sum(row[:2] in hours for row in source - target)
        counts = (
            len(target & source),
            n_changed,
            len(source - target) - n_changed,
            len(target - source),
        )
        expected.append((key, key in published, *counts))
    assert_same_rows(files.publish_reconciliation(spark, data_dir), expected)


def test_read_monthly_files(spark, data_dir, published):
    expected = [
        (*model.parse_monthly_key(key), *row)
        for key, rows in published.items()
        for row in rows
    ]
    assert_same_rows(files.read_monthly_files(spark, data_dir), expected)
    assert_same_rows(files.import_monthly_files(spark, data_dir), set(expected))


def test_scan_gzip_csv(spark, data_dir, published):
    assert_same_rows(
        steps.scan_gzip_csv(spark, data_dir), model.add_row_numbers(published)
    )


def test_repair_monthly_files(spark, data_dir, published):
    expected = []
    for key, rows in published.items():
        was_sorted = rows == model.sort_in_file_order(rows)
        repaired = model.sort_in_file_order(set(rows))
        expected.append((key, len(rows), len(repaired), was_sorted, rows != repaired))
    assert_same_rows(files.repair_monthly_files(spark, data_dir), expected)


def test_promote_staged_files(spark, data_dir):
    objects = {row["object_key"]: row for row in model.load_output_objects(data_dir)}
    targets = model.group_by_key(
        ("/".join(["actuals", *key.split("/")[1:5], key.split("/")[-1]]), key)
        for key in objects
        if key.endswith(".csv.gz") and key.count("/") >= 4
    )
    expected = []
    for target, keys in targets.items():
        if sources := [
            (objects[key]["modified_at"], key) for key in keys if key != target
        ]:
            _, latest_key = max(sources)
            n_rows = len(model.read_monthly(objects[latest_key]["content"]))
            expected.append(
                (target, latest_key, len(sources), target in objects, n_rows)
            )
    assert_same_rows(files.promote_staged_files(spark, data_dir), expected)


def test_sink_keyed_files_round_trip(spark, data_dir):
    written = collect_rows(transforms.dam_transform(spark, data_dir))
    expected = [(f"{iso}/{day}.csv.gz", *rest) for iso, day, *rest in written]
    assert_same_rows(steps.sink_keyed_files(spark, data_dir), expected)
