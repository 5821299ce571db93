"""Read reports with an unknown schema, unioning columns by name and inferring their types."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_max,
    arrays_zip,
    coalesce,
    col,
    lit,
    posexplode,
    transform,
    when,
)

from wattbook.functions.delivery import parse_numeric_cell
from wattbook.operators.columns import (
    MAX_COLUMNS,
    collect_column_specs,
    make_unique_names,
)
from wattbook.operators.manifest import FILE_KEY
from wattbook.scratch import materialize
from wattbook.sources.reports import is_data_row, report_format, unpack_reports
from wattbook.sources.unpack import get_column_values, explode_blocks

# Ordered from narrowest to widest; a column gets the widest type required by any of its cells.
_TYPES = ("long", "double", "string")
_LINEAGE_COLUMNS = (*FILE_KEY, "member")


def _infer_type_index(cell: Column) -> Column:
    """Infer a cell's type as an index into `_TYPES`. Codes such as ``007`` remain strings."""
    return (
        when(cell.isNull(), lit(None))
        .when(cell.rlike(r"\A[+-]?(?:0|[1-9]\d{0,17})\z"), 0)
        .when(
            ~cell.rlike(r"\A[+-]?\d+\z")
            & parse_numeric_cell(cell, "double").isNotNull(),
            1,
        )
        .otherwise(2)
    )


def _infer_column_types(blocks: DataFrame, max_columns: int) -> dict[str, str]:
    """Infer each column's type from its values across all files, preserving header order."""
    columns = blocks.select(
        posexplode(arrays_zip("header", "cells")).alias("place", "column")
    )
    type_index = array_max(transform(array_distinct("column.cells"), _infer_type_index))
    specs_df = columns.groupBy(col("column.header").alias("header")).agg(
        F.min("place").alias("place"),
        coalesce(F.max(type_index), lit(2)).alias("needed"),
    )
    specs = collect_column_specs(specs_df, max_columns)
    sorted_specs = sorted(specs, key=lambda row: (row.place, row.header))
    return {row.header: _TYPES[row.needed] for row in sorted_specs}


def scan_with_inferred_schema(
    objects: DataFrame, max_columns: int = MAX_COLUMNS
) -> DataFrame:
    """Read all readable CSV and ZIP files, with one column per distinct header name.

    The leading columns are ``iso``, ``object_key`` and ``member``. Columns missing from a file
    are null in its rows. Raises if there are more than ``max_columns`` header names.
    """
    blocks = materialize(
        unpack_reports(objects.filter(report_format().isNotNull()), FILE_KEY)
    )
    types = _infer_column_types(blocks, max_columns)
    names = make_unique_names(types, taken=_LINEAGE_COLUMNS)
    aliases = {f"cell_{index}": header for index, header in enumerate(types)}
    columns = {
        alias: get_column_values(lit(header), types[header])
        for alias, header in aliases.items()
    }
    output_columns = (
        col(alias).alias(names[header]) for alias, header in aliases.items()
    )
    return (
        explode_blocks(blocks, columns)
        .filter(is_data_row())
        .select(*_LINEAGE_COLUMNS, *output_columns)
    )
