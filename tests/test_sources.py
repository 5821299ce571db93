"""Tests for listing and reading report files. Malformed files are synthetic test data."""

import gzip
import os
import tracemalloc
from datetime import date, datetime, timezone

import pytest
from pyspark import TaskContext
from pyspark.sql.functions import col, lit, spark_partition_id

from tests.helpers import (
    assert_same_rows,
    read_files,
    collect_rows,
    write_files,
    make_zip,
)
from tests.model import group_by_key
from wattbook.feeds import DAM
from wattbook.operators.manifest import Days, PickRule, select_files, with_feed
from wattbook.sinks.objects import restore_snapshot
from wattbook.sources import unpack
from wattbook.sources.inferred import scan_with_inferred_schema
from wattbook.sources.objects import list_objects, walk_objects, with_content
from wattbook.sources.reports import is_data_row, list_reports, scan_reports

HEADER = "DeliveryDate,HourEnding,SettlementPoint,SettlementPointPrice,DSTFlag"
ROW = "11/06/2022,01:00,007,20.5,N"
SOUND = f"{HEADER}\n{ROW}\n"

# Maps file name to (content, expected node values or rejection reason).
FILES = {
    "plain.csv": (SOUND, ["007"]),
    "no_line_end.csv": (SOUND.strip(), ["007"]),
    "bom_crlf_blank.csv": (f"\ufeff\r\n{HEADER}\r\n\r\n{ROW}\r\n  \r\n", ["007"]),
    "quotes.csv": (
        '"SettlementPoint",x\n"a ""b"", c",1\n5" pipe,2\n"x\r\ny",',
        ['a "b", c', '5" pipe', "x\r\ny"],
    ),
    "quote_after_comma.csv": ('SettlementPoint,x\n"a,""b",1\n",",2\n', ['a,"b', ","]),
    "untrimmed.csv": ("SettlementPoint,x\n A ,1\nNA,2\n NA,3\n", [" A ", None, " NA"]),
    "short_rows.csv": (f'{HEADER}\n1,2,"a,b"\n{ROW}\n1\n', ["a,b", "007", None]),
    "short_and_blank.csv": (
        "SettlementPoint,x\n\n\nA\n \nB,1\n\nC\nD,2",
        ["A", "B", "C", "D"],
    ),
    "twice.csv": ("SettlementPoint,SettlementPoint\nfirst,second\n", ["first"]),
    "long_cells.csv": (
        f"{'h' * 200_000},SettlementPoint\n{'c' * 2_000_000},A\n",
        ["A"],
    ),
    "other_columns.csv": ("Hour,Load\n1,5\n2,6\n", [None, None]),
    "members.zip": (
        make_zip({"a/data.txt": SOUND, "b": "x,SettlementPoint\n1,B"}),
        ["007", "B"],
    ),
    "header_only.csv": (HEADER, []),
    "upper.CSV": (SOUND, []),
    "packed.csv.gz": (gzip.compress(SOUND.encode()), []),
    "empty.csv": ("", "bad_csv"),
    "blank.csv": ("\ufeff\n\n", "bad_csv"),
    "latin.csv": (SOUND.encode() + b"\xe9\n", "bad_csv"),
    "open_quote.csv": (f'{HEADER}\n1,2,3,4,"N\n', "bad_csv"),
    "open_after_doubled.csv": (f'{HEADER}\n1,2,3,4,"N""', "bad_csv"),
    "long_row.csv": (f"{SOUND}{ROW},\n", "bad_csv"),
    "bad_member.zip": (make_zip({"a.csv": SOUND, "b.csv": ""}), "bad_csv"),
    "no_members.zip": (make_zip({}), "bad_archive"),
    "cut.zip": (make_zip({"a.csv": SOUND})[:-10], "bad_archive"),
    "garbled.zip": (
        make_zip({"a": "", "b": SOUND}).replace(b"b", b"c", 1),
        "bad_archive",
    ),
}


def scan(spark, root, **options):
    """Scan reports with null file sizes, since results must not depend on them."""
    files = with_feed(list_reports(spark, str(root), market="east1"))
    return scan_reports(
        files.withColumn("size_bytes", lit(None).cast("long")), **options
    )


@pytest.fixture(scope="module")
def scanned(spark, tmp_path_factory):
    root = tmp_path_factory.mktemp("reports")
    write_files(
        root / DAM.key_prefix, {name: content for name, (content, _) in FILES.items()}
    )
    rows = scan(spark, root).orderBy("member", "position").collect()
    return group_by_key((row.object_key.partition("/")[2], row) for row in rows)


@pytest.mark.parametrize("name", FILES)
def test_report_is_parsed_or_rejected_with_reason(scanned, name):
    rows, (_, expected) = scanned[name], FILES[name]
    if isinstance(expected, str):
        (row,) = rows
        assert row.reason == expected and row.message and row.position is None
    else:
        assert {row.reason for row in rows} == {None}
        assert [row.node for row in rows if row.position] == expected


def test_large_file_is_fully_read_and_distributed_across_partitions(spark, tmp_path):
    count = 25 * unpack.ROWS_PER_BLOCK + 1
    text = HEADER + "".join(f"\n11/06/2022,01:00,A,{n},N" for n in range(1, count + 1))
    files = {
        f"{DAM.key_prefix}/a.zip": make_zip({"a": text}),
        f"{DAM.key_prefix}/a.csv": text,
    }
    df = scan(spark, write_files(tmp_path, files), share_rows=True).filter(
        is_data_row()
    )
    rows = collect_rows(df.select("member", spark_partition_id(), "position", "price"))
    for member in ("a", None):
        assert sorted(row[2:] for row in rows if row[0] == member) == [
            (n, n) for n in range(1, count + 1)
        ]
    assert (
        len({partition_id for member, partition_id, *_ in rows if member is None}) > 1
    )


def test_listing_includes_empty_hidden_and_special_character_files(spark, tmp_path):
    files = {
        "a/_x": "",
        "a/.y/z": "1",
        "a/b c%20:[*]風.csv": "22",
        "ab": "333",
        "c/d": "4444",
    }
    root = write_files(tmp_path / "a root%41", files)
    assert_same_rows(
        list_objects(spark, root).select("object_key", "size_bytes"),
        [(key, len(content)) for key, content in files.items()],
    )
    assert_same_rows(
        list_objects(spark, f"file:{root}", "a/.").select("object_key"), [("a/.y/z",)]
    )
    assert list_objects(spark, f"{root}/nothing").count() == 0


def test_listing_is_complete_when_tree_exceeds_per_task_limit(spark, tmp_path):
    keys = [f"hot/{a}/{b}/file" for a in range(6) for b in range(6)] + [
        "cold/file",
        "file",
    ]
    root = write_files(tmp_path, dict.fromkeys(keys, ""))
    listing = walk_objects(spark, root, lambda path: True, folders_per_task=3)
    assert_same_rows(listing.select("object_key"), [(key,) for key in keys])


def test_directory_listing_is_parallelized_across_tasks(spark, tmp_path):
    root = write_files(tmp_path / "root", {f"a/b/{i}/file": "" for i in range(100)})
    task_marker_dir = write_files(tmp_path / "tasks", {})

    def record_task_and_accept(path):
        if path.endswith("file"):
            open(f"{task_marker_dir}/{TaskContext.get().taskAttemptId()}", "w").close()
        return True

    assert walk_objects(spark, root, record_task_and_accept).count() == 100
    assert len(read_files(task_marker_dir)) > min(
        2, spark.sparkContext.defaultParallelism
    )


def test_keys_invalid_as_file_paths_are_restored_and_listed(spark, tmp_path):
    keys = [
        "a",
        "a/",
        "a//b",
        "a/b",
        "/c",
        "../d",
        "e/./f",
        "風" * 200,
        "g.wattbook-file",
        "h/i",
    ]
    snapshot = spark.createDataFrame(
        zip(keys, map(str.encode, keys)), ["object_key", "content"]
    )
    root = str(tmp_path / "root")
    inventory = restore_snapshot(snapshot, root, col("object_key"))
    for objects in (inventory, list_objects(spark, root)):
        assert_same_rows(with_content(objects).select(snapshot.columns), snapshot)
    assert {"root/a/b", "root/h/i"} < read_files(tmp_path).keys()
    assert all(path.startswith("root/") for path in read_files(tmp_path))


def test_archive_is_unpacked_one_member_at_a_time():
    member = "x\n" + f"{'y' * 999}\n" * 1_000
    archive = make_zip({str(i): member for i in range(40)})
    tracemalloc.start()
    n_rows = sum(
        len(block.cells[0])
        for block in unpack._read_file_blocks(archive, unpack.ZIP, [""])
    )
    _, peak = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    assert n_rows == 40_000 and peak < 8 * len(member)


def test_only_configured_missing_values_are_parsed_as_null(spark, tmp_path):
    files = list_objects(spark, write_files(tmp_path, {"a": "node,x\nNA,1\n,2\n"}))
    blocks = unpack.unpack_files(files, lit(unpack.PLAIN), ["object_key"], missing=[""])
    assert blocks.first().cells[0] == ["NA", None]


def test_modification_times_use_market_timezone(spark, tmp_path):
    write_files(tmp_path, {"a": ""})
    mtime = datetime(2022, 11, 7, 6, tzinfo=timezone.utc).timestamp()
    os.utime(tmp_path / "a", (mtime, mtime))
    assert list_objects(spark, str(tmp_path)).first().modified_at == datetime(
        2022, 11, 7
    )


def test_reports_are_listed_per_market_and_feed(spark, tmp_path):
    keys = [
        "east1/00012331/a",
        "east1/00012331_b",
        "east1/00012329/c",
        "west2/00012331/d/e",
        "stray",
    ]
    root = write_files(tmp_path, dict.fromkeys(keys, ""))
    assert_same_rows(
        list_reports(spark, root, [DAM]).select("iso", "object_key"),
        [("east1", "00012331/a"), ("east1", "00012331_b"), ("west2", "00012331/d/e")],
    )
    with pytest.raises(FileNotFoundError):
        list_reports(spark, f"{root}/mistyped")


@pytest.mark.parametrize(
    ("days", "rule", "expected"),
    [
        (Days(), PickRule(), "bce"),
        (Days(), PickRule(all_files=True), "bcde"),
        (Days(), PickRule(lag_days=0), "ce"),
        (Days(), PickRule(arrived_by=datetime(2022, 11, 7)), "bd"),
        (Days(date(2022, 1, 2), date(2022, 11, 6)), PickRule(), "c"),
        (Days.of([date(2024, 2, 29), date(2022, 1, 1)] * 2), PickRule(), "be"),
        (Days.of([]), PickRule(), ""),
    ],
)
def test_selects_files_by_partition_date_and_rule(spark, days, rule, expected):
    arrival_days = {
        "20211230_a": 1,
        "20211231_b": 1,
        "20221105_c": 8,
        "20221105_d": 7,
        "20240228_e": 9,
    }
    rows = [
        ("x", f"00012331/_{name}", datetime(2022, 11, day))
        for name, day in arrival_days.items()
    ]
    objects_df = spark.createDataFrame(
        rows, "iso string, object_key string, modified_at timestamp_ntz"
    )
    selected = select_files(objects_df, days=days, rule=rule).collect()
    assert sorted(row.object_key[-1] for row in selected) == list(expected)


def test_schema_is_inferred_across_all_files(spark, tmp_path):
    files = {
        "a.csv": "n,p.x,code,ISO,void\n1,2,007,x,\n-3,NA,12,y,\n",
        "b.zip": make_zip({"m": "p.x,N\n2.5,text\n"}),
    }
    df = scan_with_inferred_schema(
        list_reports(spark, write_files(tmp_path, files), market="e")
    )
    assert df.dtypes[3:] == [
        ("n", "bigint"),
        ("p.x", "double"),
        ("N_2", "string"),
        ("code", "string"),
        ("ISO_2", "string"),
        ("void", "string"),
    ]
    assert_same_rows(
        df,
        [
            ("e", "a.csv", None, 1, 2.0, None, "007", "x", None),
            ("e", "a.csv", None, -3, None, None, "12", "y", None),
            ("e", "b.zip", "m", None, 2.5, "text", None, None, None),
        ],
    )
