"""Generate a small, fully synthetic test dataset with many edge cases."""

import csv
import gzip
import io
import math
import random
from datetime import date, datetime, time, timedelta

import pyarrow as pa
import pyarrow.parquet as pq

from tests.helpers import make_zip
from wattbook.feeds import AS, DAM, FEEDS, RAW_TYPES, RTM, SERVICE_HUBS

MARKETS = ("east1", "west2")
# Cover both DST transitions, a month boundary and a year boundary.
DAYS = [
    date(2022, 10, 31),
    date(2022, 11, 1),
    date(2022, 11, 5),
    date(2022, 11, 6),
    date(2022, 12, 31),
    date(2023, 1, 1),
    date(2023, 3, 12),
]
HOURS_ENDING = (1, 2, 3, 4, 24)
NODES = ("HB_A", "007", 'MILL "B", 2')
EDGE_CASE_NODES = (
    "hb_a",
    "HB_A ",
    "_X",
    ".y",
    "ÑU_風",
    "a=5%:[*]",
    "two\nlines",
    "A/B",
    "A\\B",
    "..",
    "é" * 101,
)
SERVICES = ("REGUP", "REGDN", "RRS", "NSPIN")
EDGE_CASE_CELLS = {
    "delivery_date": (
        None,
        "",
        "02/30/2023",
        "2022-11-06",
        "11/06/22",
        " 11/06/2022",
        "3/05/2023",
    )
    + ("11/06/2022\n", "01/01/0000", "7/4/2041", "13/01/2022", "١١/06/2022"),
    "hour_ending": (
        None,
        "",
        "00:00",
        "25:00",
        "HE02",
        "2",
        "02:30:00",
        "002:00",
        " 2:00",
        "+2",
    ),
    "delivery_hour": (None, 0, 25, -(2**31)),
    "delivery_interval": (None, 0, 5, 33),
    "node": (None, "", *EDGE_CASE_NODES),
    "ancillary_type": (None, "", "regup", "FAST.RES"),
    "price": (
        None,
        math.nan,
        math.inf,
        -math.inf,
        -9999999.99,
        0.0,
        0.0001,
        250.0,
        12.3456789,
    ),
    "dst_flag": (None, "", "y", "N ", "Y", "Y"),
}
_ARROW_TYPES = {"string": pa.string(), "int": pa.int32(), "double": pa.float64()}
_TIMESTAMP_TYPE = pa.timestamp("us")


def _generate_report_rows(rng, feed, day):
    """Generate one day's rows in feed field order, with edge cases in a few percent of cells."""
    names = rng.sample(SERVICES, rng.choice((3, 4, 4))) if feed == AS else NODES
    hours = [(hour_ending, "N") for hour_ending in HOURS_ENDING] + [(2, "Y")] * (
        day == date(2022, 11, 6)
    )
    rows = []
    for name in names:
        for hour_ending, dst_flag in hours:
            for interval in range(1, 5 if feed == RTM else 2):
                cells = {
                    "delivery_date": rng.choice(
                        (f"{day:%m/%d/%Y}", f"{day.month}/{day.day}/{day.year}")
                    ),
                    "hour_ending": f"{hour_ending:02}:00",
                    "delivery_hour": hour_ending,
                    "delivery_interval": interval,
                    "node": name,
                    "ancillary_type": name,
                    "price": rng.choice((20.0, 20.0, 20.01, -3.37, 120.0)),
                    "dst_flag": dst_flag,
                }
                row = [
                    (
                        rng.choice(EDGE_CASE_CELLS[field.raw])
                        if rng.random() < 0.04
                        else cells[field.raw]
                    )
                    for field in feed.fields
                ]
                rows += [row] * rng.choice((0, 1, 1, 1, 1, 1, 1, 1, 1, 2))
    return rows


def _table(rows, **column_types):
    return pa.Table.from_struct_array(
        pa.array(map(tuple, rows), pa.struct(column_types))
    )


def _generate_loaded_table(rng, feed):
    rows = []
    for iso in MARKETS:
        for day in DAYS:
            for _ in range(rng.choice((0, 1, 2, 2, 3))):
                partition_date = day + timedelta(
                    days=(feed == RTM) + rng.choice((0, 0, 0, 1, 40))
                )
                received_at = datetime.combine(partition_date, time()) + timedelta(
                    hours=rng.choice((0, 24, 24.01))
                )
                metadata = [len(rows), iso, partition_date, received_at]
                rows += [
                    metadata + row for row in _generate_report_rows(rng, feed, day)
                ]
    field_types = {
        field.loaded: _ARROW_TYPES[RAW_TYPES[field.raw]] for field in feed.fields
    }
    metadata_types = {
        "report_id": pa.int64(),
        "iso": pa.string(),
        "partition_date": pa.date32(),
    }
    return _table(rows, **metadata_types, received_at=_TIMESTAMP_TYPE, **field_types)


def _render_csv(rng, feed, rows):
    """Serialize rows as CSV with a random layout and dialect, mimicking real sources."""
    table = [[*feed.headers, "Remark"], *([*row, "a, b"] for row in rows)]
    num_columns = len(feed.headers)
    column_order = rng.choice(
        [range(num_columns), range(num_columns + 1), range(num_columns, -1, -1)] * 3
        + [range(num_columns - 1)]
    )
    buffer = io.StringIO()
    writer = csv.writer(
        buffer,
        lineterminator=rng.choice(("\n", "\r\n", "\n\n")),
        quoting=rng.choice((csv.QUOTE_MINIMAL, csv.QUOTE_ALL)),
    )
    writer.writerows([row[index] for index in column_order] for row in table)
    writer.writerows([["11/06/2022", "NA"]] * rng.choice((0, 0, 1)))
    return (rng.choice(("", "", "\ufeff")) + buffer.getvalue()).encode()


def _generate_report_file(rng, feed, day):
    rows = _generate_report_rows(rng, feed, rng.choice([day] * 9 + DAYS[:2]))
    full_csv, head_csv, tail_csv = (
        _render_csv(rng, feed, part) for part in (rows, rows[:5], rows[5:])
    )
    valid_files = [
        (".csv", full_csv),
        (".zip", make_zip({"am/a.csv": head_csv, "data.txt": tail_csv})),
    ]
    # Files that are deliberately corrupt or otherwise yield no rows.
    unusable_files = [
        (".csv", b""),
        (".csv", full_csv + b'1,"open'),
        (".csv", full_csv + b"1,2,3,4,5,6,7,8,9\n"),
        (".csv", _render_csv(rng, feed, [])),
        (".zip", make_zip({})),
        (".zip", make_zip({"a.csv": full_csv})[:-30]),
        (".zip", make_zip({"a.csv": full_csv, "seal.bin": b"\xff\xfe"})),
        (".CSV", full_csv),
        (".csv.gz", gzip.compress(full_csv, mtime=0)),
    ]
    return rng.choice(valid_files * 12 + unusable_files)


def _make_reports_with_extra_columns():
    """Yield undated reports with extra columns: numeric, text, sparse, or in one ZIP member."""
    for feed, hours in (
        (DAM, ("1:00", "1:00", "2:00", "x")),
        (RTM, ("1,1", "1,2", "2,1", "x,1")),
    ):
        cells = zip(
            hours,
            ("10", "", "30", "5"),
            ("1.5, a ,7", "2,b,1e1", "NA,c,9", "4,d,1e999"),
        )
        rows = "".join(
            f"11/06/2022,{hour},A,{price},N,{extras}\n" for hour, price, extras in cells
        )
        header = ",".join(feed.headers)
        base_csv, reordered_csv = (
            f"{header},{extra_headers}\n{rows}"
            for extra_headers in ("price,Name,feed", "feed,x,price")
        )
        yield f"{feed.key_prefix}/extras.csv", base_csv.encode()
        yield f"{feed.key_prefix}/moved.zip", make_zip(
            {"a": base_csv, "b": reordered_csv}
        )
        yield f"{feed.key_prefix}/unfilled.zip", make_zip({"a": base_csv, "b": "Load"})


def _generate_report_files(rng):
    files = []
    for iso in MARKETS:
        for feed in FEEDS:
            for day in [date(2021, 12, 31), *DAYS]:
                date_str = f"{day - timedelta(days=1):%Y%m%d}"
                stems = [
                    f"rpt.1.0.{date_str}.a",
                    f"2022/_r_{date_str}_b (1)",
                    f"r.1.0.20200101.x_{date_str}_c",
                ]
                for stem in [
                    *rng.sample(stems, rng.choice((0, 1, 2, 2, 3))),
                    f"r.0.0.{date_str}.x_20221399_",
                ]:
                    suffix, content = _generate_report_file(rng, feed, day)
                    modified_at = datetime.combine(day, time()) + timedelta(
                        days=rng.choice((0, 0, 1, 200))
                    )
                    files.append(
                        (iso, f"{feed.key_prefix}/{stem}{suffix}", modified_at, content)
                    )
        for key in (f"{DAM.key_prefix}/2022/", DAM.key_prefix, "notes//a.txt"):
            files.append((iso, key, datetime(2022, 1, 1), b""))
        files += [
            (iso, key, datetime(2022, 1, 1), content)
            for key, content in _make_reports_with_extra_columns()
        ]
        files.append(
            (
                iso,
                "00019004/load_20221105_x.csv",
                datetime(2022, 11, 5),
                b"Hour,Load\n1,5\n",
            )
        )
    return _table(
        files,
        iso=pa.string(),
        object_key=pa.string(),
        modified_at=_TIMESTAMP_TYPE,
        content=pa.binary(),
    )


def _generate_monthly_content(rng, curve):
    lines = [["date", curve, "repeated_hour_flag"]]
    for _ in range(rng.choice((0, 1, 2, 12, 12))):
        price = rng.choice(("20.0", "20", "20.01", "20.0000001", "-3.37", ""))
        lines.append(
            [f"2022-11-06 0{rng.randrange(3)}:00:00", price, rng.choice("0001")]
        )
    text = "".join(
        ",".join(line[::-1] if curve == "rtm" else line) + "\n" for line in lines
    )
    return gzip.compress(text.encode(), mtime=0)


def _generate_monthly_files(rng):
    energy_series = [
        (feed.name, node)
        for feed in (DAM, RTM)
        for node in (*NODES, *EDGE_CASE_NODES[:7])
    ]
    files = {
        "actuals/dam/east1/GONE/2022/": b"",
        "tmp/short.csv.gz": _generate_monthly_content(rng, "dam"),
    }
    for iso in MARKETS:
        for curve, node in [
            *energy_series,
            ("spin", SERVICE_HUBS[0]),
            ("regup", SERVICE_HUBS[4]),
        ]:
            prefix = f"{curve}/{iso}/{node}/2022"
            filename = f"{node}_{curve}_202211.csv.gz"
            keys = [f"actuals/{prefix}/{filename}"] * 3
            keys += [
                f"tmp/{prefix}/{filename}",
                f"actuals/{prefix}/11/{filename}",
                f"actuals/{prefix}/x.csv.gz",
            ]
            files |= {
                key: _generate_monthly_content(rng, curve)
                for key in rng.sample(keys, 3)
            }
    rows = [
        (key, datetime(2022, 12, rng.choice((1, 2))), content)
        for key, content in files.items()
    ]
    return _table(
        rows, object_key=pa.string(), modified_at=_TIMESTAMP_TYPE, content=pa.binary()
    )


def _generate_stored_prices(rng):
    starts = (
        datetime(2022, 10, 31, 12),
        datetime(2022, 11, 5, 12),
        datetime(2023, 3, 11, 20),
    )
    hours = [(start + timedelta(hours=n), 0) for start in starts for n in range(40)]
    hours.append((datetime(2022, 11, 6, 1), 1))
    price_offsets = {
        "HB_A": 0,
        "HB_FLAT": None,
        "007": 0.5,
        "hb_a": 1.0,
        "A/B": 1.4,
        " x\\": 7,
        "ÑU_風": 70,
    }
    series = [
        (curve, node, offset)
        for curve in ("dam", "rtm")
        for node, offset in price_offsets.items()
    ]
    series += [
        (curve, hub, 0) for curve in ("spin", "regup") for hub in SERVICE_HUBS[:4]
    ]
    rows = [("dam", "east1", "UNPRICED", "202207", datetime(2022, 11, 8, 22), 0, None)]
    for iso in MARKETS:
        for curve, node, offset in series:
            for hour, flag in hours:
                for _ in range(rng.choice((0, 0, 1, 1, 1, 1, 1, 1, 2, 3))):
                    price = 25.0 if offset is None else 20.25 + hour.hour + offset
                    if offset is not None and rng.random() < 0.04:
                        price = rng.choice((None, None, -5.123457, 100.0, 99999.0))
                    partition_time = hour + timedelta(days=rng.choice((0, 0, 0, 1)))
                    flip_flag = rng.random() < 0.02
                    rows.append(
                        (
                            curve,
                            iso,
                            node,
                            f"{partition_time:%Y%m}",
                            hour,
                            flag ^ flip_flag,
                            price,
                        )
                    )
    string_columns = dict.fromkeys(("curve", "iso", "node", "year_month"), pa.string())
    return _table(
        rows,
        **string_columns,
        hour_start=_TIMESTAMP_TYPE,
        repeated_hour_flag=pa.int32(),
        price=pa.float64(),
    )


def write_dataset(output_dir, seed=7, *, empty=False):
    """Write the six tables to ``output_dir`` as Parquet and return its path as a string."""
    rng = random.Random(seed)
    tables = {f"{feed.name}_raw": _generate_loaded_table(rng, feed) for feed in FEEDS}
    tables["report_files"] = _generate_report_files(rng)
    tables["monthly_files"] = _generate_monthly_files(rng)
    tables["stored_prices"] = _generate_stored_prices(rng)
    for name, table in tables.items():
        pq.write_table(
            table.slice(0, 0) if empty else table, f"{output_dir}/{name}.parquet"
        )
    return str(output_dir)
