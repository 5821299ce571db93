"""Per-file report transforms that handle extra columns added by the source.

Extra columns can differ between files, so they are packed into an array in each row and exploded
into rows of ``extra_name`` and ``extra_number`` or ``extra_text``. All files share one query plan.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_except,
    bool_and,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    forall,
    get,
    inline_outer,
    lit,
    size,
    struct,
    when,
)

from wattbook.feeds import AS, DAM, HOUR_KEYS, RAW_TYPES, RTM, Feed
from wattbook.functions.delivery import parse_numeric_cell
from wattbook.functions.prices import is_priced
from wattbook.operators.columns import stack
from wattbook.operators.manifest import FILE_KEY
from wattbook.operators.series import unpivot_curves
from wattbook.operators.transforms import transform_as, transform_dam, transform_rtm
from wattbook.sources.unpack import get_column_values, explode_blocks

_EXTRA_FIELDS = ("extra_name", "extra_number", "extra_text")


def _is_number(cell: Column) -> Column:
    return cell.isNull() | is_priced(parse_numeric_cell(cell, "double")).eqNullSafe(
        True
    )


def _with_extra_columns(blocks: DataFrame, feed: Feed) -> DataFrame:
    """Add ``columns``: ``name`` and ``is_numeric`` for each extra column in any archive member."""
    is_numeric = forall(array_distinct(get_column_values(col("name"))), _is_number)
    extra_columns = (
        blocks.withColumn("name", explode(array_except("header", lit(feed.headers))))
        .groupBy(*FILE_KEY, "name")
        .agg(bool_and(is_numeric).alias("is_numeric"))
        .groupBy(*FILE_KEY)
        .agg(collect_list(struct("name", "is_numeric")).alias("columns"))
    )
    joined = blocks.join(extra_columns, list(FILE_KEY), "left")
    return joined.withColumn("columns", coalesce("columns", array()))


def _extras_by_row() -> Column:
    """Build an array of the values of the file's extra ``columns`` for each row in a block."""

    def build_extra_struct(column: Column, row_index: Column) -> Column:
        cell = get(get_column_values(column["name"]), row_index)
        is_numeric = column["is_numeric"]
        number = when(is_numeric, parse_numeric_cell(cell, "double"))
        text = when(~is_numeric, cell)
        return struct(
            *(
                x.alias(name)
                for x, name in zip((column["name"], number, text), _EXTRA_FIELDS)
            )
        )

    return F.transform(
        get("cells", 0),
        lambda _, i: F.transform(
            "columns", lambda column: build_extra_struct(column, i)
        ),
    )


def _extract_report_rows(
    blocks: DataFrame, feed: Feed, **extra_cols: Column
) -> DataFrame:
    """Explode a feed's blocks into rows with the file key and the report's original column names."""
    feed_cols = {
        field.header: get_column_values(lit(field.header), RAW_TYPES[field.raw])
        for field in feed.fields
    }
    return explode_blocks(blocks, feed_cols | extra_cols).select(
        *FILE_KEY, *feed_cols, *extra_cols
    )


def _transform_dam_blocks(blocks: DataFrame) -> DataFrame:
    rows = _extract_report_rows(
        _with_extra_columns(blocks, DAM), DAM, extras=_extras_by_row()
    )
    has_all_extras = forall(
        "extras",
        lambda extra: extra["extra_number"].isNotNull()
        | extra["extra_text"].isNotNull(),
    )
    return (
        transform_dam(rows.filter(has_all_extras))
        .select("*", inline_outer("extras"))
        .withColumns({"curve": lit(DAM.name), "price": col(DAM.name)})
    )


def _transform_rtm_blocks(blocks: DataFrame) -> DataFrame:
    """Average each numeric extra column separately, keeping only hours where all have a mean."""
    blocks = _with_extra_columns(blocks, RTM)
    blocks = blocks.withColumn(
        "columns", F.filter("columns", lambda column: column["is_numeric"])
    )
    n_extras = col("n_extras")
    extra_number = col("extra_number")
    rows = (
        _extract_report_rows(blocks, RTM, extras=_extras_by_row())
        .select(
            *FILE_KEY,
            *RTM.headers,
            size("extras").alias("n_extras"),
            inline_outer("extras"),
        )
        .withColumn("extra_number", when(n_extras > 0, extra_number).otherwise(0.0))
    )
    n_means = count("extra_name").over(
        Window.partitionBy(*FILE_KEY, "node", *HOUR_KEYS)
    )
    return (
        transform_rtm(rows, by=[*FILE_KEY, "n_extras", "extra_name"])
        .withColumn("n_means", n_means)
        .filter(col("n_means") == n_extras)
        .withColumn("extra_number", when(n_extras > 0, extra_number))
        .withColumns({"curve": lit(RTM.name), "price": col(RTM.name)})
    )


def _transform_ancillary_blocks(blocks: DataFrame) -> DataFrame:
    return unpivot_curves(
        transform_as(_extract_report_rows(blocks, AS), day=FILE_KEY)
    ).dropna(subset="price")


def transform_files(blocks: DataFrame) -> DataFrame:
    """Apply each feed's transform to unpacked reports, file by file.

    An extra column is numeric if all its values in the file are finite numbers or null. Day-ahead
    rows keep all extra columns, real-time hours keep the means of the numeric ones, and ancillary
    hours keep none. Records with any missing value are dropped. Each remaining record produces
    one row per extra column, or a single row if there are none.
    """
    transforms = {
        DAM: _transform_dam_blocks,
        RTM: _transform_rtm_blocks,
        AS: _transform_ancillary_blocks,
    }
    results = (
        transform(blocks.filter(col("feed") == feed.name))
        for feed, transform in transforms.items()
    )
    return stack(results).select(
        *FILE_KEY, "curve", "node", *HOUR_KEYS, "price", *_EXTRA_FIELDS
    )
