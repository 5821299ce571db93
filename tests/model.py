"""Pure-Python reference implementation of the file jobs, processing one file and row at a time."""

import csv
import gzip
import io
import math
import re
import zipfile
from collections import defaultdict
from dataclasses import dataclass
from datetime import date, datetime, timedelta
from decimal import ROUND_HALF_UP, Decimal
from functools import cached_property
from typing import NamedTuple

import pyarrow.parquet as pq

FEEDS = {"00012331": "dam", "00012329": "as", "00012301": "rtm"}
CURVES = {"REGUP": "regup", "REGDN": "regdown", "RRS": "spin", "NSPIN": "nonspin"}
HUBS = [f"ANCSVCS_HB_{name}" for name in ("NORTH", "SOUTH", "WEST", "HOUSTON", "PAN")]
# Source CSV column for each `RawRow` field, by feed.
HEADERS = {
    "dam": "DeliveryDate,HourEnding,,,SettlementPoint,,SettlementPointPrice,DSTFlag",
    "as": "DeliveryDate,HourEnding,,,,AncillaryType,MCPC,DSTFlag",
    "rtm": "DeliveryDate,,DeliveryHour,DeliveryInterval,SettlementPointName,,"
    "SettlementPointPrice,DSTFlag",
}


class RawRow(NamedTuple):
    delivery_date: str
    hour_ending: str
    delivery_hour: int
    delivery_interval: int
    node: str
    ancillary_type: str
    price: float
    dst_flag: str


class Reading(NamedTuple):
    name: str
    hour: tuple
    interval: int
    price: float


def group_by_key(pairs):
    groups = defaultdict(list)
    for key, value in pairs:
        groups[key].append(value)
    return groups


def mean(prices):
    decimal_mean = sum(Decimal(repr(price)) for price in prices) / len(prices)
    return float(decimal_mean.quantize(Decimal("0.000001"), ROUND_HALF_UP))


def rounded(row):
    return (*row[:-1], None if row[-1] is None else mean([row[-1]]))


def _parse_cell(text, dtype):
    if text in (None, "", "NA", "N/A", "NaN", "nan", "NULL", "null"):
        return None
    try:
        return dtype(text) if dtype is not float or math.isfinite(float(text)) else None
    except ValueError:
        return None


def _parse_reading(row):
    """Parse a row into a `Reading`, or return None if it is invalid. The price may be null."""
    date_match = re.fullmatch(
        r"(\d\d?)/(\d\d?)/(\d{4})", row.delivery_date or "", re.ASCII
    )
    hour_ending = str(row.hour_ending or row.delivery_hour).split(":")[0]
    name = row.node or row.ancillary_type
    if not (date_match and name and re.fullmatch(r"\d\d?", hour_ending)):
        return None
    try:
        hour_start = datetime(
            int(date_match[3]),
            int(date_match[1]),
            int(date_match[2]),
            int(hour_ending) - 1,
        )
        dst_flag = ["N", "Y"].index(row.dst_flag)
    except ValueError:
        return None
    return Reading(name, (hour_start, dst_flag), row.delivery_interval, row.price)


def _parse_csv(content):
    buffer = io.StringIO(content.decode("utf-8-sig"), newline="")
    header, *rows = filter(None, csv.reader(buffer, strict=True))
    if any(len(row) > len(header) for row in rows):
        raise ValueError("a row is longer than the header")
    return header, [dict(zip(header, row)) for row in rows]


@dataclass
class Report:
    iso: str
    object_key: str
    modified_at: datetime
    content: bytes

    def __post_init__(self):
        self.feed = FEEDS.get(self.object_key[:8])
        self.reason, self.csvs = None, {}
        try:
            self.csvs = {
                name: _parse_csv(content) for name, content in self._members().items()
            }
        except zipfile.BadZipFile:
            self.reason = "bad_archive"
        except (ValueError, csv.Error):
            self.reason = "bad_csv"

    def _members(self):
        if not self.object_key.endswith(".zip"):
            return {None: self.content} if self.object_key.endswith(".csv") else {}
        archive = zipfile.ZipFile(io.BytesIO(self.content))
        if not archive.namelist():
            raise zipfile.BadZipFile
        return {name: archive.read(name) for name in archive.namelist()}

    def day(self, lag=1):
        key_parts = self.object_key.split(".")
        date_candidates = re.findall(r"_(\d{8})_", self.object_key) + key_parts[3:-1]
        try:
            return date.fromisoformat(date_candidates[0]) + timedelta(days=lag)
        except (IndexError, ValueError):
            return None

    @cached_property
    def rows(self):
        """Pairs of archive member name and `RawRow`."""
        fields = list(
            zip(HEADERS[self.feed].split(","), RawRow.__annotations__.values())
        )
        return [
            (
                member,
                RawRow(
                    *(
                        _parse_cell(record.get(header), dtype)
                        for header, dtype in fields
                    )
                ),
            )
            for member, (_, records) in self.csvs.items()
            for record in records
        ]

    @cached_property
    def readings(self):
        return [
            reading
            for _, row in self.rows
            if (reading := _parse_reading(row)) and row.price is not None
        ]


def load_reports(data_dir):
    return [
        Report(**row)
        for row in pq.read_table(f"{data_dir}/report_files.parquet").to_pylist()
    ]


def group_reports_by_day(reports, lag=1):
    """Group reports by market, feed and day from the start date onward, sorted by object key."""
    sorted_reports = sorted(reports, key=lambda report: report.object_key.encode())
    groups = group_by_key(
        ((report.iso, report.feed, report.day(lag)), report)
        for report in sorted_reports
    )
    return {
        key: files
        for key, files in groups.items()
        if key[2] and key[2] >= date(2022, 1, 1)
    }


def select_daily_reports(reports):
    return [files[0] for files in group_reports_by_day(reports).values()]


def _compute_service_prices(report):
    prices = group_by_key(
        ((reading.hour, reading.name), reading.price) for reading in report.readings
    )
    services = {name for _, name in prices}
    for hour in {hour for hour, _ in prices}:
        if all((hour, name) in prices for name in services):
            for code, curve in CURVES.items():
                yield curve, hour, (
                    mean(prices[hour, code]) if code in services else None
                )


def compute_prices(reports, lag=1):
    """Return the reports' ``(date, flag, price)`` rows, keyed by curve, ISO, node and month."""
    rows = defaultdict(list)
    interval_prices = defaultdict(list)
    for report in reports:
        month = f"{report.day(lag):%Y%m}"
        if report.feed == "as":
            for curve, hour, price in _compute_service_prices(report):
                for hub in HUBS:
                    rows[curve, report.iso, hub, month].append((*hour, price))
            continue
        for node, hour, _, price in report.readings:
            series = (report.feed, report.iso, node, month)
            if report.feed == "dam":
                rows[series].append((*hour, price))
            else:
                interval_prices[series, hour].append(price)
    for (series, hour), prices in interval_prices.items():
        rows[series].append((*hour, mean(prices)))
    return rows


def transform_report(report):
    """Transform one report into rows of curve, node, hour, price and extra column name/values."""
    if report.feed == "as":
        priced_rows = (
            row for row in _compute_service_prices(report) if row[-1] is not None
        )
        return [
            (curve, None, *hour, price, None, None, None)
            for curve, hour, price in priced_rows
        ]
    records = [
        record
        for _, member_records in report.csvs.values()
        for record in member_records
    ]
    column_names = {name for header, _ in report.csvs.values() for name in header}
    extra_dtypes = {}
    for name in column_names - set(filter(None, HEADERS[report.feed].split(","))):
        cells = filter(None, (_parse_cell(record.get(name), str) for record in records))
        extra_dtypes[name] = (
            float
            if all(_parse_cell(cell, float) is not None for cell in cells)
            else str
        )
    if report.feed == "rtm":
        extra_dtypes = {
            name: dtype for name, dtype in extra_dtypes.items() if dtype is float
        }
    results = [
        (
            (reading.name, *reading.hour),
            [
                row.price,
                *(
                    _parse_cell(record.get(name), extra_dtypes[name])
                    for name in extra_dtypes
                ),
            ],
        )
        for record, (_, row) in zip(records, report.rows)
        if (reading := _parse_reading(row))
    ]
    if report.feed == "rtm":
        columns = {
            node_hour: [
                [cell for cell in column if cell is not None] for column in zip(*rows)
            ]
            for node_hour, rows in group_by_key(results).items()
        }
        results = [
            (node_hour, list(map(mean, cells)))
            for node_hour, cells in columns.items()
            if all(cells)
        ]
    return [
        (
            report.feed,
            *node_hour,
            price,
            name,
            *((value, None) if dtype is float else (None, value)),
        )
        for node_hour, (price, *values) in results
        if None not in (price, *values)
        for (name, dtype), value in list(zip(extra_dtypes.items(), values))
        or [((None, None), None)]
    ]


def build_monthly_key(curve, iso, node, month):
    return f"actuals/{curve}/{iso}/{node}/{month[:4]}/{node}_{curve}_{month}.csv.gz"


def parse_monthly_key(key):
    """Parse a monthly file key into (curve, iso, node, month); return None for any other key."""
    series = (*key.split("/")[1:4], key[-13:-7])
    return series if len(series) == 4 and build_monthly_key(*series) == key else None


def build_monthly_rows(reports, lag=1):
    """Return the reports' price rows, grouped by monthly file key."""

    def is_path_safe(node):
        return (
            node not in (".", "..")
            and not set(node) & set("/\\")
            and len(node.encode()) <= 200
        )

    rows_by_series = compute_prices(reports, lag)
    return {
        build_monthly_key(*series): rows
        for series, rows in rows_by_series.items()
        if is_path_safe(series[2])
    }


def read_monthly(content):
    header, records = _parse_csv(gzip.decompress(content))
    price_col = header[1]
    flag_col = "repeated_hour_flag"
    return [
        (
            datetime.fromisoformat(record["date"]),
            int(record[flag_col]),
            _parse_cell(record[price_col], float),
        )
        for record in records
    ]


def load_output_objects(data_dir):
    return pq.read_table(f"{data_dir}/monthly_files.parquet").to_pylist()


def load_published_rows(data_dir):
    """Load the rows of each monthly file in a dataset, preserving file order."""
    objects = {
        row["object_key"]: row["content"] for row in load_output_objects(data_dir)
    }
    return {
        key: read_monthly(content)
        for key, content in objects.items()
        if parse_monthly_key(key)
    }


def sort_in_file_order(rows):
    return sorted(rows, key=lambda row: (row[0], row[1], row[2] is None, row[2] or 0))


def merged(existing, updates, normalise=rounded):
    """Return each file in ``updates`` merged with its existing rows, deduplicated and sorted."""
    return {
        key: sort_in_file_order({*map(normalise, existing.get(key, []) + updates[key])})
        for key in updates
    }


def add_row_numbers(files):
    return [
        (key, n, *row)
        for key, rows in files.items()
        for n, row in enumerate(rows, start=1)
    ]


def get_min_max(rows):
    prices = [price for _, _, price in rows if price is not None]
    return min(prices, default=None), max(prices, default=None)
