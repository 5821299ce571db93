"""Unpack plain, zipped or gzipped CSV files into blocks of string cells.

Spark's CSV source cannot open ZIP archives, binds columns by position and rejects rows rather
than files, so tasks parse the files with Arrow's CSV reader. Column lookup by header name,
casting and validation all happen afterwards, in Spark expressions.
"""

from __future__ import annotations

import codecs
import csv
import gzip
import io
import re
import sys
import zipfile
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from functools import partial
from itertools import accumulate
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyarrow import csv as arrow_csv
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_position,
    array_size,
    arrays_zip,
    coalesce,
    col,
    get,
    inline_outer,
    sequence,
    transform,
)

from wattbook.errors import UnreadableFileError
from wattbook.functions.delivery import parse_numeric_cell
from wattbook.operators.partitioning import repartition_for_parallelism
from wattbook.sources.objects import LOCATION_COLUMNS, iter_object_bytes

PLAIN, ZIP, GZIP = "plain", "zip", "gzip"
MISSING = "missing"
BAD_ARCHIVE = "bad_archive"
BAD_CSV = "bad_csv"
ROWS_PER_BLOCK = 10_000

# Strings that represent a missing value in reports.
NULL_VALUES = ("", "NA", "N/A", "NaN", "nan", "NULL", "null")

_BLOCK_SCHEMA = (
    "member string, header array<string>, rows_above long, cells array<array<string>>,"
    " reason string, message string"
)
_TARGET_BATCH_BYTES = 4 << 20
_MAX_PARSER_BYTES = 1 << 30
_QUOTED_FIELD_PATTERN = re.compile(rb'"(?<![^,\r\n]")[^"]*(?:""[^"]*)*("?)')


class _CsvBlock(NamedTuple):
    """Consecutive rows of one CSV in columnar form, or the error for an unreadable file."""

    member: str | None = None
    header: list[str] | None = None
    rows_above: int = 0
    cells: Sequence[pa.Array] = ()
    reason: str | None = None
    message: str | None = None


@contextmanager
def _wrap_unpack_errors() -> Iterator[None]:
    try:
        yield
    except MemoryError:
        raise
    except Exception as error:
        # Catch broadly: each codec has its own error types, and the bytes are already in memory.
        raise UnreadableFileError(BAD_ARCHIVE, f"cannot unpack: {error!r}") from error


def _members(
    content: bytes, file_format: str
) -> list[tuple[str | None, Callable[[], bytes]]]:
    """Return a (name, read function) pair for each CSV in a file. Only ZIP members have a name."""
    if file_format == PLAIN:
        return [(None, lambda: content)]
    if file_format == GZIP:
        return [(None, partial(gzip.decompress, content))]
    with _wrap_unpack_errors():
        archive = zipfile.ZipFile(io.BytesIO(content))
    if not archive.infolist():
        raise UnreadableFileError(BAD_ARCHIVE, "the archive has no members")
    return [
        (entry.filename, partial(archive.read, entry)) for entry in archive.infolist()
    ]


def _parse_csv(csv_bytes: bytes, n_columns: int, missing: Sequence[str]) -> pa.Table:
    """Parse all rows of a CSV, including the header, into ``n_columns`` string columns.

    Arrow can only skip short rows, so they are padded, parsed separately and reinserted in order.
    """
    skipped = {}

    def handle_invalid_row(row: arrow_csv.InvalidRow) -> str:
        padded = row.text + "," * (n_columns - row.actual_columns) + "\n"
        skipped[row.number - 1] = padded if row.text.strip() else ""
        return "skip" if row.actual_columns < n_columns else "error"

    names = [str(index) for index in range(n_columns)]
    block_size = min(len(csv_bytes) + 1, _MAX_PARSER_BYTES)
    table = arrow_csv.read_csv(
        pa.BufferReader(csv_bytes),
        arrow_csv.ReadOptions(
            column_names=names, use_threads=False, block_size=block_size
        ),
        arrow_csv.ParseOptions(
            newlines_in_values=True, invalid_row_handler=handle_invalid_row
        ),
        arrow_csv.ConvertOptions(
            column_types=dict.fromkeys(names, pa.string()),
            null_values=missing,
            strings_can_be_null=True,
        ),
    )
    if not any(skipped.values()):
        return table
    padded_table = _parse_csv("".join(skipped.values()).encode(), n_columns, missing)
    parsed_positions = np.delete(
        np.arange(table.num_rows + len(skipped)), list(skipped)
    )
    positions = np.append(
        parsed_positions, [position for position, line in skipped.items() if line]
    )
    return pa.concat_tables([table, padded_table]).take(positions.argsort())


def _validate_and_read_header(csv_bytes: bytes) -> list[str]:
    """Validate a CSV's encoding and quoting without copying it, and return its header."""
    chunks = iter(partial(io.BytesIO(csv_bytes).read, _TARGET_BATCH_BYTES), b"")
    if not sum(len(text.strip()) for text in codecs.iterdecode(chunks, "utf-8")):
        raise ValueError("there is no header line")
    if any(not match[1] for match in _QUOTED_FIELD_PATTERN.finditer(csv_bytes)):
        raise ValueError("a quote is left open")
    csv.field_size_limit(sys.maxsize)
    return next(
        csv.reader(io.TextIOWrapper(io.BytesIO(csv_bytes), "utf-8", newline=""))
    )


def _read_csv_blocks(
    member: str | None, read_member: Callable[[], bytes], missing: Sequence[str]
) -> list[_CsvBlock]:
    with _wrap_unpack_errors():
        csv_bytes = read_member().removeprefix(codecs.BOM_UTF8).lstrip(b"\r\n") + b"\n"
    try:
        header = _validate_and_read_header(csv_bytes)
        table = _parse_csv(csv_bytes, len(header), missing).slice(1)
    except (ValueError, csv.Error) as error:
        if "straddles" in str(error):
            raise OverflowError(
                f"a CSV row is longer than {_MAX_PARSER_BYTES} bytes"
            ) from error
        raise UnreadableFileError(
            BAD_CSV, f"{member}: {error}" if member else str(error)
        ) from error
    batches = table.to_batches(ROWS_PER_BLOCK)
    offsets = accumulate((batch.num_rows for batch in batches), initial=0)
    blocks = [
        _CsvBlock(member, header, offset, batch.columns)
        for offset, batch in zip(offsets, batches)
    ]
    return blocks or [_CsvBlock(member, header)]


def _read_file_blocks(
    content: bytes | None, file_format: str | None, missing: Sequence[str]
) -> Iterator[_CsvBlock]:
    """Yield at least one block for a file, decompressing one member at a time.

    One invalid member rejects the whole file, so later members are validated before any is yielded.
    """
    if content is None:
        yield _CsvBlock(reason=MISSING, message="the file does not exist")
    elif file_format is None:
        yield _CsvBlock()
    else:
        try:
            members = _members(content, file_format)
            for member in members[1:]:
                _read_csv_blocks(*member, missing)
            for member in members:
                yield from _read_csv_blocks(*member, missing)
        except UnreadableFileError as error:
            yield _CsvBlock(reason=error.reason, message=str(error))


def _to_list_array(values: pa.Array, sizes: Iterable[int]) -> pa.ListArray:
    return pa.ListArray.from_arrays(
        pa.array(accumulate(sizes, initial=0), pa.int32()), values
    )


def _to_record_batch(files: pa.RecordBatch, blocks: list[_CsvBlock]) -> pa.RecordBatch:
    member, header, row_offset, cells, reason, message = zip(*blocks)
    columns = [column for block in cells for column in block]
    values = pa.concat_arrays(columns) if columns else pa.array([], pa.string())
    arrays = [
        pa.array(member, pa.string()),
        pa.array(header, pa.list_(pa.string())),
        pa.array(row_offset, pa.int64()),
        _to_list_array(_to_list_array(values, map(len, columns)), map(len, cells)),
        pa.array(reason, pa.string()),
        pa.array(message, pa.string()),
    ]
    return pa.record_batch(
        [*files.columns, *arrays], [*files.schema.names, *_CsvBlock._fields]
    )


def unpack_files(
    files: DataFrame,
    file_format: Column,
    keep: Sequence[str],
    sort_by: Sequence[str] = (),
    missing: Sequence[str] = NULL_VALUES,
) -> DataFrame:
    """Read an object table into blocks of cells, passing through each file's ``keep`` columns.

    ``file_format`` is `PLAIN`, `ZIP`, `GZIP`, or null for a non-CSV file. Every file produces at
    least one block; an unreadable file's block has a ``reason`` and a ``message``. Cells that
    match one of the ``missing`` strings are read as null.

    Unpacking costs far more than listing or scanning, so files are repartitioned first. Each task
    reads its files one by one in ``sort_by`` order. Storage errors fail the task so Spark retries.
    """
    keep = list(keep)

    def unpack_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            file_indices, blocks, buffered_bytes = [], [], 0
            for index, file in enumerate(
                zip(iter_object_bytes(batch), batch["packing"].to_pylist())
            ):
                for block in _read_file_blocks(*file, missing):
                    if buffered_bytes >= _TARGET_BATCH_BYTES:
                        yield _to_record_batch(
                            batch.select(keep).take(file_indices), blocks
                        )
                        file_indices, blocks, buffered_bytes = [], [], 0
                    file_indices.append(index)
                    blocks.append(block)
                    buffered_bytes += sum(column.nbytes for column in block.cells)
            if blocks:
                yield _to_record_batch(batch.select(keep).take(file_indices), blocks)

    location_columns = [name for name in LOCATION_COLUMNS if name in files.columns]
    return (
        repartition_for_parallelism(
            files.select(*keep, *location_columns, file_format.alias("packing")), *keep
        )
        .sortWithinPartitions(*sort_by, *keep)
        .mapInArrow(
            unpack_batches, f"{files.select(*keep).schema.toDDL()}, {_BLOCK_SCHEMA}"
        )
    )


def get_column_values(header: Column, sql_type: str = "string") -> Column:
    """Return a block's values for a header name as an array; empty if the column is absent.

    Numeric values are cast here, once per block. After the explode, Spark would repeat the cast
    in every filter on them, and the generated code would grow too large for the JIT compiler.
    """
    cells = get("cells", array_position("header", header).cast("int") - 1)
    cells = coalesce(cells, array())
    if sql_type == "string":
        return cells
    return transform(cells, lambda cell: parse_numeric_cell(cell, sql_type))


def explode_blocks(blocks: DataFrame, columns: Mapping[str, Column]) -> DataFrame:
    """Explode blocks into CSV rows, with one column per `get_column_values` array in ``columns``.

    ``position`` is the 1-based row number within a CSV. An empty block produces one row with a
    null position, so every file appears in the output.
    """
    passthrough_columns = [
        name for name in blocks.columns if name not in ("cells", "rows_above")
    ]
    offset = col("rows_above")
    n_rows = array_size(get("cells", 0))
    arrays_df = blocks.withColumns(
        {"position": sequence(offset + 1, offset + n_rows), **columns}
    )
    return arrays_df.select(
        *passthrough_columns, inline_outer(arrays_zip("position", *columns))
    )
