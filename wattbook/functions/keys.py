"""Object key helpers: parse report keys and build output keys for published series."""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    concat,
    concat_ws,
    get,
    lit,
    nullif,
    octet_length,
    regexp_extract,
    regexp_replace,
    replace,
    size,
    split,
    split_part,
    substring,
    substring_index,
    transform,
    when,
)

from wattbook.feeds import FEEDS

# Monthly files are stored at actuals/{curve}/{iso}/{node}/{yyyy}/{node}_{curve}_{yyyyMM}.csv.gz.
PUBLISHED_ROOT = "actuals"
MONTHLY_SUFFIX = ".csv.gz"
_MONTHLY_KEY_PATTERN = (
    rf"\A{PUBLISHED_ROOT}/(?<curve>[^/]+)/[^/]+/(?<node>[^/]+)/(?<year>\d{{4}})/"
    r"\k<node>_\k<curve>_\k<year>(?:0[1-9]|1[0-2])\.csv\.gz\z"
)

# The report date appears between underscores, or else in the key's fourth dot-separated field.
_UNDERSCORED_DATE_PATTERN = r"_(\d{8})_"
_DOTTED_DATE_FIELD = 4

# Leaves room for curve, month and suffix within the usual 255-byte limit on a file name.
MAX_NODE_BYTES = 200

# Escape markers used in file system paths. They are not part of the object key.
_ESCAPE_MARKER = ".wattbook-"
_LITERAL, _ODD, _FILE, _CONTINUED = (
    _ESCAPE_MARKER + kind for kind in ("text", "name", "file", "more/")
)
_MAX_SEGMENT_BYTES = 240


def extract_feed_name(key: Column) -> Column:
    """Return the name of the feed matching the key's prefix, or null if none matches."""
    return coalesce(
        *(when(key.startswith(feed.key_prefix), feed.name) for feed in FEEDS)
    )


def key_date(key: Column) -> Column:
    """Extract the ``yyyyMMdd`` date from a report key. Return null if it is missing or invalid."""
    fields = split(key, r"\.")
    date_text = coalesce(
        nullif(regexp_extract(key, _UNDERSCORED_DATE_PATTERN, 1), lit("")),
        when(size(fields) > _DOTTED_DATE_FIELD, get(fields, _DOTTED_DATE_FIELD - 1)),
    )
    digits = regexp_extract(date_text, r"\A(?!0000)\d{8}\z", 0)
    return regexp_replace(digits, r"(\d{4})(\d\d)(\d\d)", "$1-$2-$3").try_cast("date")


def is_safe_segment(name: Column) -> Column:
    """Check whether a name is safe to use as a single key segment and as part of a file name."""
    return (
        ~name.isin("", ".", "..")
        & ~name.contains("/")
        & ~name.contains("\\")
        & (octet_length(name) <= MAX_NODE_BYTES)
    )


def output_key(curve: Column, iso: Column, node: Column, year_month: Column) -> Column:
    """The key of a series' monthly file; null if the node is not safe for a key."""
    file_name = concat(concat_ws("_", node, curve, year_month), lit(MONTHLY_SUFFIX))
    year = substring(year_month, 1, 4)
    key = concat_ws("/", lit(PUBLISHED_ROOT), curve, iso, node, year, file_name)
    return when(is_safe_segment(node), key)


def is_monthly_key(key: Column) -> Column:
    """Check whether a key exactly matches the format produced by `output_key`."""
    return key.rlike(_MONTHLY_KEY_PATTERN)


def parse_monthly_key(key: Column) -> dict[str, Column]:
    """Extract curve, iso, node and year_month from a monthly file's key as string columns."""
    curve, iso, node = (
        split_part(key, lit("/"), lit(position)) for position in (2, 3, 4)
    )
    year_month = substring(substring_index(key, "_", -1), 1, 6)
    return {"curve": curve, "iso": iso, "node": node, "year_month": year_month}


def canonical_key(key: Column) -> Column:
    """Build a staged file's published key from its curve, iso, node, year and file name.

    Deeper directories are dropped. Returns null for a key with fewer than five segments.
    """
    segments = split(key, "/")
    file_name = substring_index(key, "/", -1)
    target = concat_ws("/", lit(PUBLISHED_ROOT), F.slice(segments, 2, 4), file_name)
    return when(size(segments) >= 5, target)


def key_to_path(key: Column, is_also_folder: Column | None = None) -> Column:
    """Convert an object key to a valid file system path. Ordinary keys are unchanged.

    Unlike file systems, object stores allow empty segments (as in folder markers), ``.`` and
    ``..``, very long names, and keys that are also the parent folder of other keys. These are
    escaped with markers that `path_to_key` removes.
    """

    def escape_segment(segment: Column) -> Column:
        chunked = regexp_replace(segment, r"(?s)(.{50})(?=.)", f"$1{_CONTINUED}")
        return (
            when(segment.isin("", ".", ".."), concat(segment, lit(_ODD)))
            .when(octet_length(segment) > _MAX_SEGMENT_BYTES, chunked)
            .otherwise(segment)
        )

    segments = split(replace(key, lit(_ESCAPE_MARKER), lit(_LITERAL)), "/")
    path = array_join(transform(segments, escape_segment), "/")
    return (
        path
        if is_also_folder is None
        else concat_ws("", path, when(is_also_folder, _FILE))
    )


def path_to_key(path: Column) -> Column:
    """Convert an escaped path back to its object key. This is the inverse of `key_to_path`."""
    stripped = regexp_replace(
        path, "|".join(map(re.escape, (_ODD, _FILE, _CONTINUED))), ""
    )
    return replace(stripped, lit(_LITERAL), lit(_ESCAPE_MARKER))
