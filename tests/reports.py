"""Helpers for building small report files and monthly files in end-to-end job tests."""

import gzip
from datetime import timedelta
from pathlib import Path

from wattbook.feeds import RTM


def make_report(feed, day, *prices, name="a", delivered=None, iso="east1"):
    """Return ``{key: CSV text}`` for ``day``, with one row per (node or service, price) pair."""
    hour = "1,1" if feed == RTM else "01:00"
    lines = [",".join(feed.headers)]
    lines += [
        f"{delivered or day:%m/%d/%Y},{hour},{node},{price},N" for node, price in prices
    ]
    return {build_report_key(feed, day, name, iso): "\n".join(lines) + "\n"}


def build_report_key(feed, day, name="a", iso="east1"):
    return f"{iso}/{feed.key_prefix}/r_{day - timedelta(days=1):%Y%m%d}_{name}.csv"


def build_monthly_key(curve, node, month="202211", iso="east1"):
    return f"actuals/{curve}/{iso}/{node}/{month[:4]}/{node}_{curve}_{month}.csv.gz"


def gzip_lines(*lines):
    return gzip.compress("".join(f"{line}\n" for line in lines).encode())


def read_gzip_lines(root, key):
    return gzip.decompress(Path(root, key).read_bytes()).decode().splitlines()
