"""Tests for sinks and maintenance jobs. Malformed files are synthetic test data."""

from datetime import datetime
from itertools import permutations
from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlsplit

import pytest
from pyspark.errors import PythonException, SparkRuntimeException
from pyspark.sql.functions import col, raise_error, when

from tests.helpers import (
    assert_same_rows,
    get_file_versions,
    read_files,
    collect_rows,
    write_files,
)
from tests.reports import gzip_lines, read_gzip_lines, build_monthly_key
from wattbook.feeds import PRICE_SCHEMA, SERIES_MONTH_KEYS
from wattbook.plans.current_prices import CurrentPrices
from wattbook.plans.maintenance import (
    promote_staged,
    repartition_by_calendar_month,
    repair_files,
)
from wattbook.scratch import materialize, scratch_scope, shared_folder
from wattbook.sinks.gzip_csv import read_gzip_csv, write_gzip_csv
from wattbook.sinks.keyed_csv import write_keyed_csv
from wattbook.sinks.monthly_files import export_monthly_files
from wattbook.sinks.price_table import PriceTable
from wattbook.sinks.table import Table
from wattbook.storage import Folder, to_uri

HOUR = datetime(2022, 11, 6, 1)
DAM_HEADER = "date,dam,repeated_hour_flag"


def make_price_row(node, price, month="202211", hour=HOUR, iso="east1"):
    return ("dam", iso, node, month, hour, 0, price)


def make_prices_df(spark, *rows):
    return spark.createDataFrame(list(rows), PRICE_SCHEMA)


def make_price_table(spark, path, *rows):
    table = PriceTable(spark, str(path))
    table.replace(make_prices_df(spark, *rows))
    return table


def test_table_merge_preserves_other_series_and_months(spark, tmp_path):
    unrelated = [
        make_price_row("B", 1.0),
        make_price_row("B", 1.0),
        make_price_row("A", 1.0, "202210"),
        make_price_row("A", 1.0, "202210"),
    ]
    table = make_price_table(
        spark,
        tmp_path,
        make_price_row("A", None),
        make_price_row("A", None),
        make_price_row("A", 1.0),
        *unrelated,
    )
    october_versions = get_file_versions(tmp_path / "curve=dam/year_month=202210")
    for _ in range(2):
        table.merge(
            make_prices_df(
                spark,
                make_price_row("A", 1.0),
                make_price_row("A", 2.0),
                make_price_row("A", 2.0),
            )
        )
        assert_same_rows(
            table.read(),
            [
                make_price_row("A", None),
                make_price_row("A", 1.0),
                make_price_row("A", 2.0),
                *unrelated,
            ],
        )
    assert (
        get_file_versions(tmp_path / "curve=dam/year_month=202210") == october_versions
    )


@pytest.mark.parametrize(
    ("exact", "expected"), [(False, [1.0000004]), (True, [1.0, 1.0000004])]
)
def test_merge_keeps_existing_price_when_equal_to_six_decimals(
    spark, tmp_path, exact, expected
):
    table = make_price_table(spark, tmp_path, make_price_row("A", 1.0000004))
    table.merge(make_prices_df(spark, make_price_row("A", 1.0)), exact=exact)
    assert sorted(row.price for row in table.read().collect()) == expected


def test_failed_write_leaves_table_intact(spark, tmp_path):
    table = make_price_table(spark, tmp_path, make_price_row("A", 1.0))
    before = read_files(tmp_path)
    failing_df = table.read().withColumn("price", raise_error("lost").cast("double"))
    for write in (table.replace, table.rewrite):
        with pytest.raises(SparkRuntimeException):
            write(failing_df, table.pin_changes(table.read())[1])
        assert collect_rows(table.read()) == [make_price_row("A", 1.0)]
    assert before.items() <= read_files(tmp_path).items()


def test_updating_one_market_does_not_rewrite_other_markets(spark, tmp_path):
    existing_df = make_prices_df(
        spark, make_price_row("A", 1.0), make_price_row("A", 1.0, iso="west2")
    )
    updates_df = make_prices_df(spark, make_price_row("A", 2.0))
    upsert_df = updates_df.withColumns({"received_at": col("hour_start")})
    table = PriceTable(spark, f"{tmp_path}/a", 64)
    current = CurrentPrices(spark, f"{tmp_path}/b")
    table.replace(existing_df)
    current.seed(existing_df)
    before = get_file_versions(tmp_path)

    PriceTable(spark, f"{tmp_path}/a").merge(updates_df)
    current.upsert(upsert_df.withColumnRenamed("hour_start", "date"))
    unchanged = [key for key, _ in get_file_versions(tmp_path).items() & before.items()]
    for name in ("a", "b"):
        (key,) = (
            key
            for key in unchanged
            if key.startswith(name) and key.endswith(".parquet")
        )
        assert spark.read.parquet(f"{tmp_path}/{key}").first().iso == "west2"
    assert table.read().count() == 3
    assert_same_rows(
        current.read().select("iso", "price"), [("east1", 2.0), ("west2", 1.0)]
    )


def test_interrupted_partition_swap_loses_no_data_and_completes_on_next_write(
    spark, tmp_path, monkeypatch
):
    table = make_price_table(
        spark, tmp_path, make_price_row("A", 1.0), make_price_row("B", 1.0, "202210")
    )

    def truncate_partitions_and_crash(
        self, rows, partitions, layout, overwrite=Table._overwrite
    ):
        overwrite(self, rows.limit(0), partitions, layout)
        raise InterruptedError

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(Table, "_overwrite", truncate_partitions_and_crash)
        table.merge(make_prices_df(spark, make_price_row("A", 2.0)))
    assert spark.read.parquet(str(tmp_path)).count() == 1

    reopened_table = PriceTable(spark, str(tmp_path))
    merged_rows = [make_price_row("A", 1.0), make_price_row("A", 2.0)]
    assert_same_rows(
        reopened_table.read(), [*merged_rows, make_price_row("B", 1.0, "202210")]
    )
    assert_same_rows(reopened_table.read([("dam", "202211")]), merged_rows)
    reopened_table.merge(make_prices_df(spark, make_price_row("A", 3.0)))
    assert_same_rows(
        spark.read.parquet(str(tmp_path)).select("node", "price"),
        [("A", 1.0), ("A", 2.0), ("A", 3.0), ("B", 1.0)],
    )


def test_repartition_by_calendar_month_empties_wrong_partition_and_is_idempotent(
    spark, tmp_path
):
    table = make_price_table(
        spark,
        tmp_path,
        make_price_row("A", 1.0),
        make_price_row("A", 1.0, "202212"),
        make_price_row("A", 2.0, "202212"),
    )
    series = ("dam", "east1", "A")
    assert_same_rows(
        repartition_by_calendar_month(table),
        [(*series, "202211", 1, 0, 2, 2), (*series, "202212", 2, 2, 0, 0)],
    )
    assert_same_rows(table.read(), [make_price_row("A", 1.0), make_price_row("A", 2.0)])
    assert_same_rows(
        repartition_by_calendar_month(table), [(*series, "202211", 2, 0, 0, 2)]
    )


@pytest.mark.parametrize("order", list(permutations(range(3)))[::2])
def test_upserts_are_order_independent(spark, tmp_path, order):
    updates = [
        (datetime(2022, 11, 5), 9.0),
        (datetime(2022, 11, 6), 2.0),
        (datetime(2022, 11, 6), 3.0),
    ]
    schema = "iso string, node string, date timestamp_ntz, repeated_hour_flag int"
    table = CurrentPrices(spark, str(tmp_path))
    table.seed(make_prices_df(spark, make_price_row("A", 50.0)))
    for index in (*order, order[0]):
        rows = [("east1", "A", HOUR, 0, *updates[index])]
        table.upsert(
            spark.createDataFrame(
                rows, f"{schema}, received_at timestamp_ntz, price double"
            )
        )
    assert collect_rows(table.read().select("received_at", "price")) == [updates[2]]


def test_csv_export_overwrites_previous_export_and_round_trips(spark, tmp_path):
    names = (
        "007",
        " a ",
        'b "c", d',
        "e\\",
        '\\"',
        "風",
        "#",
        "",
        "x\ny",
        "x\r\ny",
        "NULL",
        '""',
    )
    values = (None, 0.1 + 0.2, 1e-7, -1e300)
    rows = [
        make_price_row(name, value, hour=datetime(2023, 3, 12, 2))
        for name in names
        for value in values
    ] * 2
    target = str(tmp_path / "export")
    write_gzip_csv(make_prices_df(spark, make_price_row("EARLIER", 1.0)), target)
    write_gzip_csv(make_prices_df(spark, *rows), target)

    actual = collect_rows(read_gzip_csv(spark, target, PRICE_SCHEMA, SERIES_MONTH_KEYS))
    assert sorted(actual, key=repr) == sorted(rows, key=repr)
    first_key = min(key for key in read_files(target) if key.endswith(".csv.gz"))
    assert read_gzip_lines(target, first_key)[:2] == [
        "curve,iso,node,year_month,hour_start,repeated_hour_flag,price",
        "dam,east1,007,202211,2023-03-12 02:00:00,0,",
    ]


def test_csv_export_rejects_directory_with_unrelated_files(spark, tmp_path):
    with pytest.raises(FileExistsError):
        write_gzip_csv(
            make_prices_df(spark, make_price_row("A", 1.0)),
            write_files(tmp_path, {"notes.txt": "kept"}),
        )
    assert read_files(tmp_path) == {"notes.txt": b"kept"}


def test_keyed_csv_spanning_multiple_batches_is_complete_and_sorted(spark, tmp_path):
    key = when(col("id") < 35_000, "a/big.csv.gz").otherwise("small.csv.gz")
    write_keyed_csv(spark.range(35_001).withColumn("output_key", key), str(tmp_path))
    assert read_gzip_lines(tmp_path, "a/big.csv.gz") == ["id", *map(str, range(35_000))]
    assert read_gzip_lines(tmp_path, "small.csv.gz") == ["id", "35000"]


@pytest.mark.parametrize("key", ["../outside", "a/../../outside", "/outside", "a//b"])
def test_folder_rejects_path_traversal_and_malformed_keys(tmp_path, key):
    with pytest.raises(ValueError, match="does not name a place"):
        Folder(str(tmp_path / "root")).write(key, b"")
    assert not read_files(tmp_path)


@pytest.mark.parametrize(
    ("path", "default_store", "uri"),
    [
        ("/a/b/", "file:///", "file:///a/b"),
        ("file:/a b", "file:///", "file:///a b"),
        ("/a", "hdfs://names:8020", "hdfs://names:8020/a"),
        ("hdfs:///a/", "hdfs://names:8020", "hdfs://names:8020/a"),
        ("hdfs://other/a", "hdfs://names:8020", "hdfs://other/a"),
        ("s3a://prices/", "hdfs://names:8020", "s3a://prices"),
        ("file:///a", "hdfs://names:8020", "file:///a"),
    ],
)
def test_uri_resolution_matches_spark(path, default_store, uri):
    assert to_uri(path, default_store) == uri


def test_interrupted_write_preserves_original_and_removes_temp_file(tmp_path):
    folder = Folder(write_files(tmp_path, {"a/file": "old"}))
    with pytest.raises(InterruptedError), folder.create("a/file") as stream:
        stream.write(b"half")
        assert [child.base_name for child in folder.children("a")] == ["file"]
        raise InterruptedError
    assert read_files(tmp_path) == {"a/file": b"old"}


def test_monthly_export_reports_unsafe_nodes_and_raises_on_write_failure(
    spark, tmp_path
):
    targets = export_monthly_files(
        make_prices_df(spark, make_price_row("A", 1.0), make_price_row("../..", 1.0)),
        str(tmp_path / "out"),
    )
    assert collect_rows(targets.unsafe_nodes) == [("east1", "../..")]
    assert list(read_files(tmp_path)) == [f"out/{build_monthly_key('dam', 'A')}"]

    blocked_root = write_files(
        tmp_path / "blocked", {"actuals": "a file where a folder is due"}
    )
    with pytest.raises(PythonException):
        export_monthly_files(
            make_prices_df(spark, make_price_row("A", 1.0)), blocked_root
        )


def test_repair_rewrites_only_invalid_files_and_is_idempotent(spark, tmp_path):
    low, high, null = (
        f"2022-11-06 00:00:00,{price},0" for price in ("9.0", "10.0", "")
    )
    rows_by_node = {
        "SOUND": (low, high, null),
        "BARE": (),
        "MIXED": (null, high, low),
        "TWICE": (low, low),
    }
    files = {
        build_monthly_key("dam", node): gzip_lines(DAM_HEADER, *rows)
        for node, rows in rows_by_node.items()
    }
    root = write_files(
        tmp_path, files | {"actuals/staged.csv.gz": gzip_lines(DAM_HEADER, low, low)}
    )
    before = get_file_versions(root)

    repair_files(spark, root)
    after = get_file_versions(root)
    assert {key.split("/")[3] for key in after if after[key] != before[key]} == {
        "MIXED",
        "TWICE",
    }
    assert read_gzip_lines(root, build_monthly_key("dam", "MIXED")) == [
        DAM_HEADER,
        low,
        high,
        null,
    ]
    assert read_gzip_lines(root, build_monthly_key("dam", "TWICE")) == [DAM_HEADER, low]
    assert repair_files(spark, root).filter("rewritten").isEmpty()
    assert get_file_versions(root) == after


def test_promotion_overwrites_only_target_file(spark, tmp_path):
    target = "actuals/dam/x/N/2022/f.csv.gz"
    staged = "tmp/dam/x/N/2022/11/f.csv.gz"
    files = {
        target: gzip_lines("a", "1"),
        staged: gzip_lines("a", "2", "2"),
        "tmp/f.csv.gz": b"",
    }
    promoted_df, invalid_keys_df = promote_staged(spark, write_files(tmp_path, files))
    assert collect_rows(promoted_df) == [(target, staged, 1, True, 2)]
    assert collect_rows(invalid_keys_df) == [("tmp/f.csv.gz",)]
    assert read_files(tmp_path) == files | {target: files[staged]}

    with pytest.raises(SparkRuntimeException, match="cannot read tmp/dam"):
        promote_staged(spark, write_files(tmp_path, {staged: "not gzip"}))
    assert read_files(tmp_path)[target] == files[staged]


def test_scratch_tables_use_checkpoint_dir_and_are_deleted_on_scope_exit(spark):
    checkpoint_dir = spark.conf.get(
        "spark.checkpoint.dir", spark.sparkContext.getCheckpointDir()
    )
    with scratch_scope():
        scratch_file = Path(urlsplit(materialize(spark.range(3)).inputFiles()[0]).path)
        assert scratch_file.exists() and scratch_file.is_relative_to(
            urlsplit(checkpoint_dir).path
        )
    assert not scratch_file.exists() and Path(urlsplit(checkpoint_dir).path).exists()


def test_cluster_requires_checkpoint_dir():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        shared_folder(SimpleNamespace(conf={}, sparkContext=context))
