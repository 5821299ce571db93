"""Write a DataFrame as one gzip CSV file per output key."""

from __future__ import annotations

import csv
import io

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, concat, concat_ws, lit, replace, when

from wattbook.operators.columns import quoted
from wattbook.sinks.objects import write_keyed_files


def _format_csv_field(value: Column) -> Column:
    text = coalesce(value.cast("string"), lit(""))
    quoted_text = concat(lit('"'), replace(text, lit('"'), lit('""')), lit('"'))
    return when(text.rlike('[",\r\n]'), quoted_text).otherwise(text)


def write_keyed_csv(df: DataFrame, root: str) -> None:
    """Write one file per ``output_key``, containing and sorted by the remaining columns."""
    column_names = [name for name in df.columns if name != "output_key"]
    buffer = io.StringIO()
    csv.writer(buffer).writerow(column_names)
    header = buffer.getvalue().removesuffix("\r\n")
    columns = [quoted(name) for name in column_names]
    line = concat_ws(",", *map(_format_csv_field, columns))
    write_keyed_files(df, root, lambda _: header, line, columns)
