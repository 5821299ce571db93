"""Scratch copies of a dataset's buckets and price table, for jobs that read and write storage."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, concat_ws

from wattbook.scratch import create_scratch_folder
from wattbook.sinks.objects import restore_snapshot
from wattbook.sinks.price_table import PriceTable
from wattbook.sources.dataset import Dataset


class Bucket(NamedTuple):
    """A restored bucket's root path and object inventory, with the original arrival times."""

    root: str
    inventory: DataFrame


def market_prefixed_key() -> Column:
    """Prefix a report's object key with its market, matching the input root's folder layout."""
    return concat_ws("/", "iso", "object_key")


def restore_input_bucket(dataset: Dataset) -> Bucket:
    """Restore the report files to a scratch bucket with one folder per market."""
    root = create_scratch_folder(dataset.spark)
    return Bucket(
        root, restore_snapshot(dataset.report_files(), root, market_prefixed_key())
    )


def restore_output_bucket(dataset: Dataset) -> Bucket:
    """Restore the monthly files and any other objects from earlier runs to a scratch bucket."""
    root = create_scratch_folder(dataset.spark)
    return Bucket(
        root, restore_snapshot(dataset.monthly_files(), root, col("object_key"))
    )


def price_table(dataset: Dataset) -> PriceTable:
    """Create a scratch price table seeded with the dataset's stored prices."""
    table = PriceTable(dataset.spark, create_scratch_folder(dataset.spark))
    prices = dataset.stored_prices()
    table.replace(prices, n_rows=prices.count())
    return table
