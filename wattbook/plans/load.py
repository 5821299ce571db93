"""Load stage of every file job: read the selected reports once and track rejected input."""

from __future__ import annotations

import logging
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    collect_set,
    count_if,
    format_string,
    struct,
    when,
)

from wattbook.errors import RejectedInputError
from wattbook.feeds import HOUR_KEYS, RAW_TYPES
from wattbook.operators.rows import MALFORMED_REASONS, rejection_reason, parse_rows
from wattbook.operators.series import with_partition_month
from wattbook.scratch import materialize_with_metrics
from wattbook.sinks.table import Table
from wattbook.sources.reports import (
    REPORT_FILE_KEY,
    is_data_row,
    is_rejected_file,
    scan_reports,
)

log = logging.getLogger(__name__)

DATED_FILE_KEY = (*REPORT_FILE_KEY, "partition_date")
_PARSED_COLUMNS = (
    "delivery_date",
    "hour_ending",
    "delivery_hour",
    "delivery_interval",
    "dst_flag",
)


@dataclass(frozen=True)
class Load:
    """Materialized contents of a run's reports, valid and invalid, and their partition ``days``."""

    scanned: DataFrame
    n_rows: int
    days: list[date]

    def raw_rows(self) -> DataFrame:
        """Return all rows of readable files in the raw layout. Needs an ``as_delivered`` load."""
        return self.scanned.filter(is_data_row()).select(
            *DATED_FILE_KEY, "member", *RAW_TYPES
        )

    def readings(self) -> DataFrame:
        """Return the valid rows that have a price."""
        valid_rows = self.scanned.filter(col("fault").isNull())
        return valid_rows.select(
            *DATED_FILE_KEY, "node", "ancillary_type", *HOUR_KEYS, "price"
        )

    def skipped_rows(self) -> DataFrame:
        """Return the rows excluded from `readings`, with the rejection reason in ``fault``."""
        invalid_rows = self.scanned.filter(is_data_row() & col("fault").isNotNull())
        return invalid_rows.select(*DATED_FILE_KEY, "member", *RAW_TYPES, "fault")

    def rejected_files(self) -> DataFrame:
        """Return the unreadable files, each with a ``reason`` and a ``message``."""
        return self.scanned.filter(is_rejected_file()).select(
            *DATED_FILE_KEY, "reason", "message"
        )

    def files(self) -> DataFrame:
        """Return one row per file with an ``unreadable`` flag and its valid row count, ``n_rows``."""
        return self.scanned.groupBy(*DATED_FILE_KEY).agg(
            bool_or(is_rejected_file()).alias("unreadable"),
            count_if(col("fault").isNull()).alias("n_rows"),
        )

    def save_skipped(self, folder: str) -> None:
        """Write `rejected_files` and `skipped_rows` as tables, overwriting their month partitions."""
        tables = {
            "rejected_files": self.rejected_files(),
            "skipped_rows": self.skipped_rows(),
        }
        for name, df in tables.items():
            df = with_partition_month(df)
            table = Table(
                df.sparkSession, f"{folder}/{name}", df.schema, ["year_month"]
            )
            table.replace(df)


def load_reports(
    files: DataFrame, *, strict: bool = False, as_delivered: bool = False
) -> Load:
    """Read the files listed in a manifest.

    Unreadable files and malformed rows are skipped, logged and recorded in the result. With
    ``strict`` they raise `RejectedInputError` instead, before the job has written any output.

    Set ``as_delivered`` for jobs that pass raw rows through. Malformed rows then never raise, and
    valid rows retain their raw dates, hours and flags, which are otherwise set to null.
    """
    is_invalid = col("fault").isNotNull()
    error_conditions = {
        "unreadable files": is_rejected_file(),
        "malformed rows": is_data_row() & col("fault").isin(*MALFORMED_REASONS),
    }
    error_detail = format_string(
        "%s/%s (%s)", "iso", "object_key", coalesce("message", "fault")
    )
    error_metrics = {
        error_type: struct(count_if(condition), F.min(when(condition, error_detail)))
        for error_type, condition in error_conditions.items()
    }
    parsed = parse_rows(scan_reports(files, DATED_FILE_KEY)).withColumn(
        "fault", rejection_reason()
    )
    if not as_delivered:
        parsed = parsed.withColumns(
            {name: when(is_invalid, col(name)) for name in _PARSED_COLUMNS}
        )
    scanned, metrics = materialize_with_metrics(
        parsed.drop("delivery_day", "hour_beginning", "name"),
        n_rows=F.count("position"),
        days=collect_set("partition_date"),
        **error_metrics,
    )
    for error_type in error_conditions:
        count, example = metrics[error_type]
        if count and strict and not (as_delivered and error_type == "malformed rows"):
            raise RejectedInputError(f"{count} {error_type}, for example {example}")
        if count:
            log.warning(
                "%d %s give no prices, for example %s", count, error_type, example
            )
    return Load(scanned, metrics["n_rows"], sorted(metrics["days"]))
