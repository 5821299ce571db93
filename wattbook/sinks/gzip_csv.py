"""Lossless export and import of a table as a folder of gzip CSV files."""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from wattbook.storage import Folder, qualify_path

_EXPORT_FILE_PATTERN = re.compile(r"\.?(?:_SUCCESS|.+\.csv\.gz)(?:\.crc)?")

# Override Spark's defaults, which trim whitespace, escape with backslashes and use ISO timestamps.
_CSV_OPTIONS = {
    "header": "true",
    "encoding": "UTF-8",
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss",
}


def write_gzip_csv(df: DataFrame, folder: str) -> None:
    """Overwrite the export in ``folder`` with ``df``, writing a header in each file.

    Raises FileExistsError if the folder contains anything other than a previous export, so a
    mistyped path does not overwrite unrelated data.
    """
    target = Folder(qualify_path(df.sparkSession, folder))
    for child in target.children():
        if not (child.is_file and _EXPORT_FILE_PATTERN.fullmatch(child.base_name)):
            raise FileExistsError(
                f"{folder} holds {child.base_name}, which is no part of an export"
            )
    df.write.options(**_CSV_OPTIONS).csv(
        target.uri, mode="overwrite", compression="gzip"
    )


def read_gzip_csv(
    spark: SparkSession,
    folder: str,
    schema: StructType | str,
    non_null_columns: tuple[str, ...] = (),
) -> DataFrame:
    """Read an export, failing on any row that does not match ``schema``.

    CSV cannot distinguish nulls from empty strings, so nulls in the string columns listed in
    ``non_null_columns`` are read as empty strings.
    """
    reader = spark.read.schema(schema).options(**_CSV_OPTIONS)
    df = reader.csv(folder, multiLine=True, enforceSchema=False, mode="FAILFAST")
    return df.fillna("", subset=list(non_null_columns))
