"""Tests for streaming jobs, covering restarts, failures and late-arriving data."""

from datetime import date, datetime

import pytest
from pyspark.errors import StreamingQueryException

from tests.helpers import assert_same_rows, get_file_versions, collect_rows, write_files
from tests.reports import (
    gzip_lines,
    read_gzip_lines,
    build_monthly_key,
    make_report,
    build_report_key,
)
from wattbook.feeds import AS, DAM, RTM
from wattbook.plans.publish import publish
from wattbook.sinks.price_table import PriceTable
from wattbook.streaming import ingest
from wattbook.streaming.alerts import SpreadAlerts
from wattbook.streaming.ingest import ReportIngest
from wattbook.streaming.job import PartitionSpec
from wattbook.streaming.prices import (
    CompleteServiceHours,
    DamMerge,
    LatestPrices,
    RtmHourly,
)

DAY = date(2022, 11, 6)
NEXT_DAY = date(2022, 11, 7)
DECEMBER = date(2022, 12, 1)


class LandingDirectory:
    """A Parquet directory used as the streaming source for a feed's loaded rows."""

    def __init__(self, spark, root, feed):
        self.spark = spark
        self.feed = feed
        self.path = write_files(root / feed.name, {})
        metadata_schema = "iso string, partition_date date, received_at timestamp_ntz"
        self.schema = f"{metadata_schema}, {feed.loaded_schema}"

    def add(self, *rows, day=DAY, minute=0, iso="east1"):
        """Append (hour ending, name, price) rows and return a streaming DataFrame."""
        common_values = (iso, day, datetime(2023, 1, 1, 0, minute), f"{day:%m/%d/%Y}")
        records = [
            (
                *common_values,
                *((hour, 1) if self.feed == RTM else (f"{hour}:00",)),
                name,
                float(price),
                "N",
            )
            for hour, name, price in rows
        ]
        self.spark.createDataFrame(records, self.schema).coalesce(1).write.parquet(
            self.path, "append"
        )
        return self.spark.readStream.schema(self.schema).parquet(self.path)


def crash_and_replay_batch(job, *streams):
    """Crash between the batch write and checkpoint commit, then restart to replay the batch."""
    original_apply = job.apply

    def apply_and_crash(batch, batch_id):
        original_apply(batch, batch_id)
        raise RuntimeError("simulated crash")

    job.apply = apply_and_crash
    with pytest.raises(StreamingQueryException, match="simulated crash"):
        job.catch_up(*streams)
    job.apply = original_apply
    job.catch_up(*streams)


def test_late_interval_updates_mean_once_without_rewriting_other_days_or_markets(
    spark, tmp_path
):
    source = LandingDirectory(spark, tmp_path, RTM)
    job = RtmHourly(spark, str(tmp_path / "job"))
    source.add((1, "A", 10), (1, "A", 20))
    source.add((1, "A", 7), iso="west2")
    job.catch_up(source.add((1, "A", 5), day=DECEMBER))
    before = set(job.table.read().inputFiles())

    crash_and_replay_batch(job, source.add((1, "A", 60)))
    assert_same_rows(
        job.table.read().select("period", "rtm", "n_rows", "min_price", "max_price"),
        [
            (DAY, 30.0, 3, 10.0, 60.0),
            (DAY, 7.0, 1, 7.0, 7.0),
            (DECEMBER, 5.0, 1, 5.0, 5.0),
        ],
    )
    unchanged_files = before & set(job.table.read().inputFiles())
    assert_same_rows(
        spark.read.parquet(*unchanged_files).select("rtm"), [(7.0,), (5.0,)]
    )


def test_state_size_does_not_grow_with_batch_count(spark, tmp_path):
    source = LandingDirectory(spark, tmp_path, RTM)
    job = RtmHourly(spark, str(tmp_path / "job"))
    for price in range(4):
        job.catch_up(source.add((1, "A", price)))
        assert (
            sum(key.endswith(".parquet") for key in get_file_versions(tmp_path / "job"))
            == 1
        )
    assert collect_rows(job.table.read().select("rtm", "n_rows")) == [(1.5, 4)]
    with pytest.raises(ValueError, match="was started with"):
        RtmHourly(spark, str(tmp_path / "job"), PartitionSpec(by_month=True))


def test_complete_hours_are_retracted_and_restored_as_services_arrive(spark, tmp_path):
    source = LandingDirectory(spark, tmp_path, AS)
    job = CompleteServiceHours(spark, str(tmp_path / "job"))

    def read_non_null_prices():
        return job.table.read().dropna().selectExpr("hour(date)", "curve", "price")

    job.catch_up(source.add((1, "RRS", 1)))
    assert_same_rows(read_non_null_prices(), [(0, "spin", 1.0)])
    job.catch_up(source.add((2, "REGUP", 2)))
    assert job.table.read().isEmpty()
    crash_and_replay_batch(job, source.add((1, "REGUP", 4), (1, "RRS", 2)))
    assert_same_rows(read_non_null_prices(), [(0, "spin", 1.5), (0, "regup", 4.0)])


def test_replayed_day_ahead_batch_creates_no_duplicates(spark, tmp_path):
    source = LandingDirectory(spark, tmp_path, DAM)
    table = PriceTable(spark, str(tmp_path / "table"))
    job = DamMerge(spark, str(tmp_path / "job"), table)
    job.catch_up(source.add((1, "A", 1)))
    crash_and_replay_batch(job, source.add((1, "A", 1), (1, "A", 2)))
    job.catch_up(source.add((25, "A", 3)))
    assert_same_rows(table.read().select("price"), [(1.0,), (2.0,)])


def test_latest_price_is_updated_by_corrections_but_not_older_intervals(
    spark, tmp_path
):
    source = LandingDirectory(spark, tmp_path, RTM)
    job = LatestPrices(spark, str(tmp_path / "job"))
    job.catch_up(source.add((2, "A", 50), (2, "B", 7)))
    crash_and_replay_batch(job, source.add((2, "A", 40), (1, "A", 99), minute=1))
    latest_df = job.table.read().select("node", "price", "n_rows")
    assert_same_rows(latest_df, [("A", 40.0, 3), ("B", 7.0, 1)])


def test_each_alert_is_written_once_by_first_batch_with_both_prices(spark, tmp_path):
    dam = LandingDirectory(spark, tmp_path, DAM)
    rtm = LandingDirectory(spark, tmp_path, RTM)
    job = SpreadAlerts(spark, str(tmp_path / "job"))
    job.catch_up(dam.add((1, "B", 20)), rtm.add((1, "A", 128.14), (1, "A", 128.13)))
    crash_and_replay_batch(job, dam.add((1, "A", 28.14)), rtm.add((1, "B", -80)))
    job.catch_up(dam.add((1, "A", 28.14), (1, "B", 21)), rtm.add((1, "A", 128.14)))
    assert_same_rows(
        job.table.read().select("batch_id", "node", "spread"),
        [(1, "A", 100.0), (1, "B", -100.0), (2, "B", -101.0)],
    )


def test_late_file_with_smaller_key_supersedes_earlier_file(spark, tmp_path):
    reports, out = tmp_path / "in", tmp_path / "out"
    job = ReportIngest(spark, str(tmp_path / "job"), str(out))
    initial_files = make_report(
        RTM, DAY, ("A", 10), ("GONE", 1), name="m"
    ) | make_report(RTM, DECEMBER, ("A", 1))
    initial_files |= make_report(RTM, DAY, ("A", 1), iso="west2") | make_report(
        DAM, DAY, ("A", 1), name="m"
    )
    job.catch_up(job.watch(write_files(reports, initial_files)))
    before = get_file_versions(out)

    late_files = make_report(RTM, DAY, ("A", 20)) | make_report(
        RTM, NEXT_DAY, ("A", 40), delivered=DAY
    )
    late_files |= make_report(DAM, DAY, ("A", 99), name="z")
    crash_and_replay_batch(job, job.watch(write_files(reports, late_files)))
    assert read_gzip_lines(out, build_monthly_key("rtm", "A"))[1:] == [
        "0,30.0,2022-11-06 00:00:00"
    ]
    assert read_gzip_lines(out, build_monthly_key("rtm", "GONE"))[1:] == []
    rewritten = {key for key, _ in get_file_versions(out).items() - before.items()}
    assert rewritten == {
        build_monthly_key("rtm", "A"),
        build_monthly_key("rtm", "GONE"),
    }

    job.catch_up(job.watch(write_files(reports, {build_report_key(DAM, DAY): ""})))
    assert read_gzip_lines(out, build_monthly_key("dam", "A"))[1:] == []
    file_counts_df = job.files.read().groupBy("batch_id", "unreadable").count()
    assert sorted(collect_rows(file_counts_df)) == [
        (0, False, 4),
        (1, False, 2),
        (2, True, 1),
    ]


def test_ingest_preserves_rows_from_other_writers(spark, tmp_path, monkeypatch):
    reports = tmp_path / "in"
    key = build_monthly_key("dam", "A")
    history = ["2022-11-01 00:00:00,1.0,0", "2022-11-06 00:00:00,2.0,0"]
    out = write_files(
        tmp_path / "out", {key: gzip_lines("date,dam,repeated_hour_flag", *history)}
    )
    job = ReportIngest(spark, str(tmp_path / "job"), out)

    def read_prices():
        return [float(line.split(",")[1]) for line in read_gzip_lines(out, key)[1:]]

    def write_and_crash(rows, root, original_write=ingest.write_monthly_files):
        original_write(rows, root)
        raise RuntimeError("simulated crash")

    stream = job.watch(
        write_files(reports, make_report(DAM, DAY, ("A", 2), ("A", 3), name="m"))
    )
    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(ingest, "write_monthly_files", write_and_crash)
        job.catch_up(stream)
    job.catch_up(stream)
    assert read_prices() == [1, 2, 3]

    publish(
        spark,
        write_files(tmp_path / "other", make_report(DAM, NEXT_DAY, ("A", 5))),
        out,
        [DAM],
    )
    job.catch_up(job.watch(write_files(reports, make_report(DAM, DAY, ("A", 4)))))
    assert read_prices() == [1, 2, 4, 5]
