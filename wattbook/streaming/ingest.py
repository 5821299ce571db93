"""Incremental ingestion: merge report files into the monthly files as they arrive."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, coalesce, col, lit, when

from wattbook.feeds import AS, ENERGY_CURVES, FEEDS, HOUR_KEYS
from wattbook.functions.keys import parse_monthly_key
from wattbook.functions.prices import round_price
from wattbook.operators.columns import stack
from wattbook.operators.manifest import FEED_DAY_KEY, FILE_KEY, select_files
from wattbook.operators.partitioning import repartition_by_row_count
from wattbook.operators.series import (
    count_price_rows,
    to_feed_hours,
    to_price_rows,
    get_series_months,
    with_partition_month,
)
from wattbook.plans.load import load_reports
from wattbook.scratch import materialize, scratch_scope
from wattbook.sinks.monthly_files import (
    OutputTargets,
    to_file_rows,
    write_monthly_files,
)
from wattbook.sinks.table import MARKET_BUCKETS, MarketTable, Partition
from wattbook.sources.monthly_files import (
    FILE_ROW_COLUMNS,
    with_file_location,
    scan_monthly_files,
)
from wattbook.sources.reports import list_reports
from wattbook.storage import Folder
from wattbook.streaming.job import StreamJob

_FEED_MONTH_KEY = ["iso", "feed", "year_month"]
_HOUR_SCHEMA = "date timestamp_ntz, repeated_hour_flag int, price double"


def _with_feed_month(file_rows: DataFrame) -> DataFrame:
    key_parts = parse_monthly_key(col("output_key"))
    feed = when(key_parts["curve"].isin(*ENERGY_CURVES), key_parts["curve"]).otherwise(
        AS.name
    )
    return file_rows.withColumns({**key_parts, "feed": feed})


def _reconcile_rows(
    found: DataFrame, added: DataFrame, due: DataFrame, n_rows: int
) -> DataFrame:
    """Deduplicate existing (``found``) and expected (``due``) rows, and flag them for the merge.

    ``stays`` marks rows to retain and ``is_added`` marks rows owned by this job. An existing row
    that is not in ``added`` belongs to another writer and is always retained.
    """
    origin, price = col("origin"), col("price")
    sources = {"found": found, "added": added, "due": due}
    is_external = col("found") & ~col("added")
    tagged_dfs = (
        df.select(*FILE_ROW_COLUMNS, lit(name).alias("origin"))
        for name, df in sources.items()
    )
    return (
        repartition_by_row_count(stack(tagged_dfs), "output_key", n_rows=n_rows)
        .groupBy("output_key", *HOUR_KEYS, round_price(price))
        .agg(
            coalesce(F.min(when(origin == "found", price)), F.min(price)).alias(
                "price"
            ),
            *(bool_or(origin == name).alias(name) for name in sources),
        )
        .filter(col("found") | col("due"))
        .withColumns({"stays": is_external | col("due"), "is_added": ~is_external})
        .select(*FILE_ROW_COLUMNS, "stays", "is_added")
    )


class ReportIngest(StreamJob):
    """Incrementally merges report prices into the monthly files under ``output_root``.

    The input is a stream of object rows, from listings or snapshots. A file is loaded only once,
    and only if it has the smallest object key so far for its day. Its market, feed and month are
    then republished. The job tracks the rows it has added, and a late-arriving smaller key or a
    changed mean replaces only those. Pre-existing rows, and rows that another job merges in
    between runs, are preserved.

    ``files`` records every file opened, and whether it was unreadable. A batch reads and rewrites
    only the months, feeds and market buckets of its own files.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        output_root: str,
        buckets: int = MARKET_BUCKETS,
    ):
        super().__init__(spark, root)
        self.output_root = output_root

        def create_state_table(name: str, columns_ddl: str) -> MarketTable:
            schema = f"iso string, feed string, year_month string, {columns_ddl}"
            path = f"{self.root}/{name}"
            partition_by = ["year_month", "feed"]
            return MarketTable(spark, path, schema, partition_by, buckets=buckets)

        file_ddl = "object_key string, unreadable boolean, n_rows long, batch_id long"
        self.files = create_state_table("files", f"partition_date date, {file_ddl}")
        series_ddl = "node string, ancillary_type string"
        self._readings = create_state_table(
            "readings", f"partition_date date, {series_ddl}, {_HOUR_SCHEMA}"
        )
        self._added = create_state_table("added", f"output_key string, {_HOUR_SCHEMA}")

    def count_added(self) -> int:
        """Return the number of monthly file rows recorded as added by this job."""
        return self._added.read().count()

    def watch(self, input_root: str, market: str | None = None) -> DataFrame:
        """Record new files under ``input_root`` in the inbox, and return the inbox as a stream.

        Spark's file source never emits an empty file, but one can have its day's smallest key.
        A file is new if it is absent from the previous listing; duplicate entries are harmless.
        """
        inbox = Folder(f"{self.root}/inbox")
        inbox.make_folder("")
        with scratch_scope():
            listing = list_reports(self.spark, input_root, FEEDS, market)
            listing_table = MarketTable(
                self.spark, f"{self.root}/listing", listing.schema.toDDL(), []
            )
            new_files = listing.join(
                listing_table.read(),
                [*FILE_KEY, "size_bytes", "modified_at"],
                "left_anti",
            )
            if not new_files.isEmpty():
                new_files.write.parquet(inbox.uri, mode="append")
                listing_table.replace(
                    listing.unionByName(
                        listing_table.read().join(listing, "iso", "left_anti")
                    )
                )
        return self.spark.readStream.schema(listing.schema).parquet(inbox.uri)

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        incoming_files, partitions = self.files.pin_changes(select_files(batch))
        previous_files = self.files.read(partitions).filter(col("batch_id") < batch_id)
        min_keys = previous_files.groupBy(*FEED_DAY_KEY).agg(
            F.min("object_key").alias("first_key")
        )
        is_min_key = col("first_key").isNull() | (col("object_key") <= col("first_key"))
        load = load_reports(
            incoming_files.join(min_keys, list(FEED_DAY_KEY), "left").filter(is_min_key)
        )
        if not load.days:
            return
        loaded_files, partitions = self.files.pin_changes(
            with_partition_month(load.files())
        )

        unchanged_readings = self._readings.read(partitions).join(
            loaded_files, list(FEED_DAY_KEY), "left_anti"
        )
        new_readings = with_partition_month(load.readings())
        self._readings.rewrite(stack([unchanged_readings, new_readings]), partitions)
        self._republish(loaded_files.select(*_FEED_MONTH_KEY).distinct(), partitions)
        previous_files = self.files.read(partitions).filter(col("batch_id") < batch_id)
        loaded_files = loaded_files.withColumn("batch_id", lit(batch_id))
        self.files.rewrite(stack([previous_files, loaded_files]), partitions)

    def _republish(self, months: DataFrame, partitions: list[Partition]) -> None:
        """Recompute prices for ``months`` and rewrite their monthly files.

        Rows are recorded as added before they are written, and until their removal is confirmed.
        A retry can therefore identify this job's rows, whichever files were already replaced.
        """
        readings = self._readings.read(partitions)
        added = self._added.read(partitions)
        hours = materialize(
            to_feed_hours(readings.join(months, _FEED_MONTH_KEY, "left_semi"))
        )
        affected_added = added.join(months, _FEED_MONTH_KEY, "left_semi")
        keys = (
            OutputTargets(get_series_months(hours))
            .keys.union(affected_added.select("output_key"))
            .distinct()
        )
        existing = materialize(
            scan_monthly_files(with_file_location(keys, self.output_root)).select(
                *FILE_ROW_COLUMNS
            )
        )
        n_expected = count_price_rows(hours)
        n_rows = n_expected + stack([existing, added]).count()
        expected = to_file_rows(to_price_rows(hours, n_rows=n_expected))
        reconciled = materialize(
            _reconcile_rows(existing, affected_added, expected, n_rows)
        )

        unaffected_added = added.join(months, _FEED_MONTH_KEY, "left_anti")
        updated_added = stack(
            [unaffected_added, _with_feed_month(reconciled.filter("is_added"))]
        )
        self._added.rewrite(updated_added, partitions, n_rows=n_rows)
        # A deleted row gets a null date: it is not written, but still triggers its file's rewrite.
        date = when(col("stays"), col("date"))
        write_monthly_files(reconciled.withColumn("date", date), self.output_root)
