"""End-to-end CLI tests using a single market's bucket."""

from datetime import date

import pytest

from tests.helpers import read_files, write_files
from tests.reports import build_monthly_key, make_report
from wattbook.cli import build_parser
from wattbook.feeds import DAM

NOVEMBER = build_monthly_key("dam", "A")
DECEMBER = build_monthly_key("dam", "A", "202212")


@pytest.fixture
def run(spark, tmp_path):
    files = make_report(DAM, date(2022, 11, 6), ("A", 1)) | make_report(
        DAM, date(2022, 12, 1), ("A", 2)
    )
    write_files(tmp_path / "in", files)

    def run_command(line):
        args = build_parser().parse_args(
            [arg.replace("@", f"{tmp_path}/") for arg in line.split()]
        )
        args.run(spark, args)

    return run_command


@pytest.mark.parametrize(
    ("line", "expected"),
    [
        ("publish --input @in --feeds dam --account @account", {NOVEMBER, DECEMBER}),
        ("publish --input @in/east1 --market east1 --from 2022-11-07", {DECEMBER}),
        ("publish --input @in --days 2022-11-30 --lag-days 0 --strict", {NOVEMBER}),
        (
            "ingest --input @in/east1 --market east1 --progress @progress",
            {NOVEMBER, DECEMBER},
        ),
        ("nightly --input @in --at 2022-11-07T00:00", set()),
        ("repair", set()),
        ("promote", set()),
    ],
)
def test_commands_write_expected_monthly_files(run, tmp_path, line, expected):
    run(f"{line} --output @out")
    assert set(read_files(tmp_path / "out")) == expected


def test_table_commands_write_expected_output(spark, run, tmp_path):
    run("daily --input @in --tables @daily --feeds dam rtm --to 2022-11-30")
    assert spark.read.parquet(str(tmp_path / "daily/dam")).count() == 1
    run("monthly --tables @daily --output @out --feeds dam --months 202211 202212")
    assert set(read_files(tmp_path / "out")) == {NOVEMBER}
    run("backfill --input @in --table @table --progress @progress --buckets 4")
    run("refile --table @table")
    run("export --table @table --target @export")
    assert spark.read.csv(str(tmp_path / "export"), header=True).count() == 2


def test_freshness_and_import_commands_read_published_files(spark, run, tmp_path):
    run("publish --input @in --output @out")
    run("freshness --output @out --at 2022-12-01T08:00")
    with pytest.raises(SystemExit, match="1 series are stale"):
        run("freshness --output @out --at 2022-12-02T08:00")
    run("import --output @out --table @table")
    assert spark.read.parquet(str(tmp_path / "table")).count() == 2


def test_query_command_prints_result(run, sample_dir, capsys):
    run(f"query freshness_report --data {sample_dir}")
    assert "lag_minutes" in capsys.readouterr().out
