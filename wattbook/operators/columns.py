"""Helpers for DataFrames with dynamic, data-dependent schemas."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from functools import reduce
from itertools import chain, count
from operator import or_

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import isnan, lit

# Default limit on dynamically generated columns. Query planning becomes very slow above it.
MAX_COLUMNS = 2_000


def quoted(name: str) -> Column:
    """Return the column with this exact name, even if it contains dots or backticks."""
    return F.col("`" + name.replace("`", "``") + "`")


def stack(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, keeping duplicates and filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def drop_nulls(df: DataFrame, *, but: Sequence[str] = ()) -> DataFrame:
    """Drop rows with a null or NaN in any column not listed in ``but``."""
    checked_cols = [
        (quoted(name), dtype) for name, dtype in df.dtypes if name not in but
    ]
    null_checks = (
        col.isNull() | isnan(col) if dtype in ("float", "double") else col.isNull()
        for col, dtype in checked_cols
    )
    return df.filter(~reduce(or_, null_checks, lit(False)))


def collect_column_specs(specs: DataFrame, max_columns: int) -> list[Row]:
    """Collect one row per output column. Raise rather than truncate above ``max_columns``."""
    rows = specs.limit(max_columns + 1).collect()
    if len(rows) > max_columns:
        raise ValueError(f"the result would have more than {max_columns} columns")
    return rows


def make_unique_names(wanted: Iterable[str], taken: Iterable[str]) -> dict[str, str]:
    """Map each requested name to a unique column name, adding a numeric suffix on collision.

    Names are compared case-insensitively, as in Spark.
    """
    used_names = {name.lower() for name in taken}
    name_map = {}
    for requested_name in wanted:
        base_name = requested_name or "unnamed"
        candidates = chain(
            [base_name], (f"{base_name}_{suffix}" for suffix in count(2))
        )
        name_map[requested_name] = next(
            name for name in candidates if name.lower() not in used_names
        )
        used_names.add(name_map[requested_name].lower())
    return name_map
