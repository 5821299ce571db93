"""End-to-end tests for the batch jobs. Malformed files are synthetic test data."""

import os
from contextlib import contextmanager
from datetime import date, datetime, timezone

import pytest
from pyspark import TaskContext
from pyspark.errors import SparkRuntimeException

from tests.helpers import (
    assert_same_rows,
    get_file_versions,
    read_files,
    collect_rows,
    write_files,
)
from tests.reports import (
    gzip_lines,
    read_gzip_lines,
    build_monthly_key,
    make_report,
    build_report_key,
)
from wattbook.errors import RejectedInputError
from wattbook.feeds import AS, DAM, FEEDS, RTM, SERVICE_HUBS
from wattbook.operators.manifest import Days
from wattbook.plans.backfill import backfill_by_month, backfill_range, rerun_days
from wattbook.plans.daily import publish_stored_days, store_days
from wattbook.plans.landing import land_reports
from wattbook.plans.publish import publish, publish_last_day
from wattbook.sinks.price_table import PriceTable
from wattbook.storage import Folder

DAY = date(2022, 11, 6)
NEXT_DAY = date(2022, 11, 7)
DECEMBER = date(2022, 12, 1)
DAM_HEADER = "date,dam,repeated_hour_flag"


@pytest.fixture
def out(tmp_path):
    return write_files(tmp_path / "out", {})


def test_merge_keeps_distinct_prices_sorts_and_is_idempotent(spark, tmp_path, out):
    reports = write_files(
        tmp_path / "in", make_report(DAM, DAY, ("A", 20.5), ("A", 9), ("A", 9))
    )
    existing = (
        "2022-11-06 01:00:00,19,1",
        "2022-11-06 00:00:00,,0",
        "2022-11-06 00:00:00,20.50,0",
    )
    unrelated = {
        build_monthly_key("dam", "B"): b"never opened",
        "tmp/note.txt": b"kept",
    }
    write_files(
        out,
        {build_monthly_key("dam", "A"): gzip_lines(DAM_HEADER, *existing), **unrelated},
    )
    before = get_file_versions(out)

    result = publish(spark, reports, out)
    assert read_gzip_lines(out, build_monthly_key("dam", "A")) == [
        DAM_HEADER,
        "2022-11-06 00:00:00,9.0,0",
        "2022-11-06 00:00:00,20.5,0",
        "2022-11-06 00:00:00,,0",
        "2022-11-06 01:00:00,19.0,1",
    ]
    assert [key for key, _ in get_file_versions(out).items() - before.items()] == [
        build_monthly_key("dam", "A")
    ]
    assert collect_rows(result.merge.files()) == [
        (build_monthly_key("dam", "A"), True, 3)
    ]
    assert [row.price for row in result.merge.added_rows().collect()] == [9.0]

    first_output = read_files(out)
    assert publish(spark, reports, out).merge.added_rows().isEmpty()
    assert read_files(out) == first_output


def test_task_retry_after_file_replacement_is_idempotent(
    spark, tmp_path, out, monkeypatch
):
    reports = write_files(tmp_path / "in", make_report(DAM, DAY, ("A", 2)))
    write_files(
        out,
        {
            build_monthly_key("dam", "A"): gzip_lines(
                DAM_HEADER, "2022-11-06 00:00:00,1.0,0"
            )
        },
    )
    crash_marker = tmp_path / "died"

    class CrashingFolder(Folder):
        @contextmanager
        def create(self, key):
            with super().create(key) as stream:
                yield stream
            if TaskContext.get().attemptNumber() == 0:
                crash_marker.touch()
                os._exit(1)

    monkeypatch.setattr("wattbook.sinks.objects.Folder", CrashingFolder)
    result = publish(spark, reports, out, [DAM])
    assert crash_marker.exists()
    assert read_gzip_lines(out, build_monthly_key("dam", "A"))[1:] == [
        "2022-11-06 00:00:00,1.0,0",
        "2022-11-06 00:00:00,2.0,0",
    ]
    assert collect_rows(result.merge.files()) == [
        (build_monthly_key("dam", "A"), True, 1)
    ]


def test_incremental_publish_matches_full_publish(spark, tmp_path, out):
    files = make_report(DAM, DAY, ("A", 1)) | make_report(
        DAM, NEXT_DAY, ("A", 1), ("A", 2), delivered=DAY
    )
    files |= make_report(AS, DAY, ("RRS", 3)) | make_report(AS, NEXT_DAY, ("REGUP", 4))
    reports = write_files(tmp_path / "in", files)
    publish(spark, reports, str(tmp_path / "at_once"), [DAM, AS])
    for day in (NEXT_DAY, DAY):
        publish(spark, reports, out, [DAM, AS], Days.of([day]))
    assert read_files(out) == read_files(tmp_path / "at_once")


def test_each_feed_has_its_own_file_layout(spark, tmp_path, out):
    files = make_report(AS, DAY, ("RRS", 3)) | make_report(RTM, DAY, ("A", 10))
    files |= make_report(RTM, NEXT_DAY, ("A", 10), ("A", 0), delivered=DAY)
    files |= make_report(RTM, DECEMBER, ("A", 7), delivered=DAY)
    publish(spark, write_files(tmp_path / "in", files), out)

    assert len(read_files(out)) == 22
    assert read_gzip_lines(out, build_monthly_key("rtm", "A")) == [
        "repeated_hour_flag,rtm,date",
        "0,6.666667,2022-11-06 00:00:00",
    ]
    assert read_gzip_lines(out, build_monthly_key("rtm", "A", "202212"))[1:] == [
        "0,7.0,2022-11-06 00:00:00"
    ]
    for hub in SERVICE_HUBS:
        assert read_gzip_lines(out, build_monthly_key("spin", hub))[1:] == [
            "2022-11-06 00:00:00,3.0,0"
        ]
        assert read_gzip_lines(out, build_monthly_key("regup", hub)) == [
            "date,regup,repeated_hour_flag",
            "2022-11-06 00:00:00,,0",
        ]


def test_skipped_input_is_audited_and_logged(spark, tmp_path, out, caplog):
    files = make_report(DAM, DAY, ("A", 1), ("..", 2), ("B", "")) | {
        build_report_key(DAM, NEXT_DAY): ""
    }
    files[build_report_key(DAM, DAY)] += "11/31/2022,01:00,C,3,N\n"
    publish(spark, write_files(tmp_path / "in", files), out).save(
        str(tmp_path / "account")
    )

    def read_audit(name, *columns):
        return spark.read.parquet(str(tmp_path / "account" / name)).select(*columns)

    assert list(read_files(out)) == [build_monthly_key("dam", "A")]
    assert_same_rows(
        read_audit("rejected_files", "partition_date", "reason"),
        [(NEXT_DAY, "bad_csv")],
    )
    assert_same_rows(
        read_audit("skipped_rows", "node", "fault"),
        [("B", "no_price"), ("C", "bad_date")],
    )
    assert_same_rows(read_audit("unsafe_nodes", "iso", "node"), [("east1", "..")])
    for warning in ("1 unreadable files", "1 malformed rows", "not safe for a key"):
        assert warning in caplog.text


@pytest.mark.parametrize(
    "content", ["", ",".join(DAM.headers) + "\n11/06/2022,01:00,A,1,maybe"]
)
def test_strict_mode_fails_before_writing(spark, tmp_path, out, content):
    files = make_report(DAM, DAY, ("A", 1)) | {build_report_key(DAM, NEXT_DAY): content}
    with pytest.raises(RejectedInputError, match="r_20221106_a.csv"):
        publish(spark, write_files(tmp_path / "in", files), out, strict=True)
    assert not read_files(out)


@pytest.mark.parametrize(
    "content",
    [
        b"not gzip",
        gzip_lines("date,price,repeated_hour_flag"),
        gzip_lines(DAM_HEADER, "yesterday,1.0,0"),
        gzip_lines(DAM_HEADER, "2022-11-06 00:00:00,high,0"),
    ],
    ids=["packing", "header", "date", "price"],
)
def test_unreadable_monthly_file_fails_without_modifying_output(
    spark, tmp_path, out, content
):
    reports = write_files(tmp_path / "in", make_report(DAM, DAY, ("A", 1), ("B", 2)))
    write_files(out, {build_monthly_key("dam", "A"): content})
    with pytest.raises(SparkRuntimeException, match="cannot read actuals/dam/east1/A"):
        publish(spark, reports, out, [DAM])
    assert read_files(out) == {build_monthly_key("dam", "A"): content}


def test_nightly_run_reads_only_its_partition_as_of_run_time(spark, tmp_path, out):
    files = make_report(DAM, DAY, ("LATE", 1)) | make_report(
        DAM, DAY, ("PUNCTUAL", 2), name="b"
    )
    reports = write_files(
        tmp_path / "in", files | {build_report_key(DAM, NEXT_DAY): ""}
    )
    run_time = datetime(2022, 11, 7, 6, tzinfo=timezone.utc)
    for key in read_files(reports):
        mtime = run_time.timestamp() + 0.5 * (key == build_report_key(DAM, DAY))
        os.utime(f"{reports}/{key}", (mtime, mtime))
    publish_last_day(spark, reports, out, run_time, strict=True)
    assert list(read_files(out)) == [build_monthly_key("dam", "PUNCTUAL")]


def test_rerun_publishes_only_successfully_loaded_days(spark, tmp_path, out):
    files = (
        make_report(DAM, DAY, ("A", 1))
        | make_report(DAM, DECEMBER, ("B", 1))
        | make_report(RTM, DAY)
    )
    reports = write_files(
        tmp_path / "in", files | {build_report_key(DAM, NEXT_DAY): ""}
    )
    status_df = rerun_days(spark, reports, out, [NEXT_DAY, DAY, NEXT_DAY], [DAM, RTM])
    assert_same_rows(
        status_df.select("feed", "partition_date", "status", "n_rows"),
        [
            ("dam", DAY, "loaded", 1),
            ("dam", NEXT_DAY, "unreadable", 0),
            ("rtm", DAY, "no_rows", 0),
            ("rtm", NEXT_DAY, "no_file", 0),
        ],
    )
    assert list(read_files(out)) == [build_monthly_key("dam", "A")]


def test_rerun_overwrites_only_selected_daily_partitions(spark, tmp_path, out):
    reports = tmp_path / "in"
    for day in (DAY, NEXT_DAY, DECEMBER):
        write_files(reports, make_report(DAM, day, ("A", 1)))
    store_days(spark, str(reports), out, DAM)
    december_versions = get_file_versions(f"{out}/partition_date={DECEMBER}")

    write_files(reports, make_report(DAM, DAY, ("B", 2)) | make_report(DAM, NEXT_DAY))
    table, _ = store_days(spark, str(reports), out, DAM, Days(DAY, NEXT_DAY))
    assert_same_rows(
        table.read().select("partition_date", "node"), [(DAY, "B"), (DECEMBER, "A")]
    )
    assert get_file_versions(f"{out}/partition_date={DECEMBER}") == december_versions


def test_daily_partition_is_retained_when_source_report_is_missing(
    spark, tmp_path, out
):
    store_days(
        spark,
        write_files(tmp_path / "first", make_report(DAM, DAY, ("A", 1))),
        out,
        DAM,
    )
    before = get_file_versions(f"{out}/partition_date={DAY}")
    new_reports = write_files(tmp_path / "later", make_report(DAM, NEXT_DAY, ("A", 2)))
    table, _ = store_days(spark, new_reports, out, DAM)
    assert_same_rows(
        table.read().select("partition_date", "dam"), [(DAY, 1.0), (NEXT_DAY, 2.0)]
    )
    assert get_file_versions(f"{out}/partition_date={DAY}") == before


def test_publish_from_daily_tables_matches_publish_from_reports(spark, tmp_path, out):
    files = make_report(RTM, DAY, ("A", 10)) | make_report(
        RTM, NEXT_DAY, ("A", 20), delivered=DAY
    )
    files |= make_report(DAM, DAY, ("A", 1), ("A", 1)) | make_report(
        AS, DECEMBER, ("RRS", 3)
    )
    reports = write_files(tmp_path / "in", files)
    tables = str(tmp_path / "tables")
    publish(spark, reports, str(tmp_path / "direct"))
    for feed, day in [(RTM, NEXT_DAY), (RTM, DAY), (DAM, DAY), (AS, DECEMBER)]:
        store_days(spark, reports, f"{tables}/{feed.name}", feed, Days.of([day]))
    write_files(reports, dict.fromkeys(files, ""))

    publish_stored_days(spark, tables, out, FEEDS, ["202211"])
    assert set(read_files(out)) == {
        build_monthly_key("dam", "A"),
        build_monthly_key("rtm", "A"),
    }
    assert read_gzip_lines(out, build_monthly_key("rtm", "A"))[1:] == [
        "0,15.0,2022-11-06 00:00:00"
    ]
    publish_stored_days(spark, tables, out)
    assert read_files(out) == read_files(tmp_path / "direct")


def test_separately_loaded_markets_share_daily_table(spark, tmp_path, out):
    for iso in ("east1", "west2"):
        reports = write_files(tmp_path / iso, make_report(DAM, DAY, ("A", 1), iso=iso))
        table, _ = store_days(spark, reports, out, DAM)
    assert_same_rows(table.read().select("iso"), [("east1",), ("west2",)])


def test_ancillary_partitions_are_sorted_by_date(spark, tmp_path, out):
    lines = [
        ",".join(AS.headers),
        *(f"11/06/2022,{hour}:00,RRS,1,N" for hour in range(24, 0, -1)),
    ]
    store_days(
        spark,
        write_files(tmp_path / "in", {build_report_key(AS, DAY): "\n".join(lines)}),
        out,
        AS,
    )
    paths = sorted(
        f"{out}/{key}" for key in read_files(out) if key.endswith(".parquet")
    )
    hours = [
        row.date.hour for path in paths for row in spark.read.parquet(path).collect()
    ]
    assert hours == list(range(24))


def test_backfill_range_filters_files_not_rows(spark, tmp_path, out):
    files = make_report(RTM, DAY, ("A", 1), delivered=DECEMBER) | {
        build_report_key(RTM, DECEMBER): ""
    }
    files |= make_report(RTM, NEXT_DAY, ("A", 3), delivered=DECEMBER)
    table = PriceTable(spark, out)
    backfill_range(
        spark, write_files(tmp_path / "in", files), table, DAY, DAY, strict=True
    )
    assert collect_rows(table.read()) == [
        ("rtm", "east1", "A", "202211", datetime(2022, 12, 1), 0, 1.0)
    ]


def test_backfill_resumes_after_crash_between_write_and_completion_marker(
    spark, tmp_path, out, monkeypatch
):
    days = (DAY, DECEMBER, date(2023, 1, 1))
    reports = tmp_path / "in"
    progress = str(tmp_path / "progress")
    for day in days:
        write_files(
            reports, make_report(DAM, day, ("A", 1), ("A", 1), ("UNPRICED", ""))
        )

    def run_backfill(**options):
        table = PriceTable(spark, out)
        return backfill_by_month(spark, str(reports), table, progress, [DAM], **options)

    def fail_on_december_marker(folder, key, content, original_write=Folder.write):
        if key.startswith("202212"):
            raise InterruptedError
        original_write(folder, key, content)

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(Folder, "write", fail_on_december_marker)
        run_backfill(months_per_step=1)
    assert [key for key in read_files(progress) if key.endswith(".done")] == [
        "202211.done"
    ]
    november_versions = get_file_versions(f"{out}/curve=dam/year_month=202211")
    write_files(
        out,
        {".spark-staging-1/curve=dam/year_month=202301/part-0.parquet": "half written"},
    )

    assert run_backfill() == []
    assert_same_rows(
        PriceTable(spark, out).read().select("year_month", "price"),
        [(f"{day:%Y%m}", 1.0) for day in days],
    )
    assert get_file_versions(f"{out}/curve=dam/year_month=202211") == november_versions
    assert spark.read.parquet(f"{progress}/skipped_rows").count() == len(days)
    assert run_backfill(days=Days(DECEMBER), max_months=0) == ["202212", "202301"]


def test_backfill_reloads_completed_month_when_new_files_arrive(spark, tmp_path, out):
    table = PriceTable(spark, out)
    progress = str(tmp_path / "progress")

    def run_backfill(folder, files):
        backfill_by_month(
            spark, write_files(tmp_path / folder, files), table, progress, [DAM]
        )

    run_backfill(
        "in", make_report(DAM, DAY, ("A", 1)) | make_report(DAM, DECEMBER, ("A", 2))
    )
    december_versions = get_file_versions(f"{out}/curve=dam/year_month=202212")
    run_backfill("in", make_report(DAM, NEXT_DAY, ("A", 3)))
    run_backfill("other", make_report(DAM, DAY, ("A", 4), iso="west2"))
    assert sorted(row.price for row in table.read().collect()) == [1, 2, 3, 4]
    assert get_file_versions(f"{out}/curve=dam/year_month=202212") == december_versions


def test_landing_returns_rejected_files(spark, tmp_path, out):
    files = make_report(DAM, DAY, ("A", "")) | {build_report_key(AS, DAY): b"\xff"}
    landed_df, rejected_df = land_reports(
        spark, write_files(tmp_path / "in", files), out
    )
    assert_same_rows(landed_df.select("feed", "node", "price"), [("dam", "A", None)])
    assert_same_rows(rejected_df.select("feed", "reason"), [("as", "bad_csv")])
    with pytest.raises(FileExistsError):
        land_reports(spark, str(tmp_path / "in"), out)
