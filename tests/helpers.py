"""Helpers for building small test inputs and comparing results."""

import io
import math
import sys
import zipfile
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame

from wattbook.session import build_session

JVM_OPTIONS = (
    "-XX:+UseParallelGC",
    "-XX:ReservedCodeCacheSize=512m",
    # Without its native library, Hadoop starts a chmod process for every local file.
    *(["-Djdk.lang.Process.launchMechanism=vfork"] if sys.platform == "linux" else []),
)


def start_session(checkpoint_dir):
    """Start a session with one task retry and a non-UTC time zone, which must not affect results."""
    settings = {
        "spark.driver.memory": "4g",
        "spark.driver.extraJavaOptions": " ".join(JVM_OPTIONS),
        "spark.sql.shuffle.partitions": "4",
        "spark.sql.session.timeZone": "America/New_York",
        "spark.ui.showConsoleProgress": "false",
    }
    spark = build_session("local[4,2]", settings)
    spark.sparkContext.setLogLevel("OFF")
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(str(checkpoint_dir))
    return spark


def run_sql(data_dir, sql):
    """Run a DuckDB query against a dataset's tables and return an Arrow table."""
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            files = path / "*.parquet" if path.is_dir() else path
            connection.read_parquet(str(files)).create_view(path.stem)
        return connection.sql(sql).to_arrow_table()


def _table_to_tuples(table):
    return list(zip(*(column.to_pylist() for column in table.columns)))


def collect_rows(df):
    return _table_to_tuples(df.toArrow())


def _sort_key(row):
    """Sort by non-float values first so that floating-point error cannot reorder rows."""
    non_float_values = [repr(value) for value in row if not isinstance(value, float)]
    return non_float_values, [
        (math.isnan(x), 0 if math.isnan(x) else x) for x in row if isinstance(x, float)
    ]


def _values_match(left, right):
    if isinstance(left, float) and isinstance(right, float):
        both_nan = math.isnan(left) and math.isnan(right)
        return both_nan or math.isclose(left, right, rel_tol=1e-10, abs_tol=1e-8)
    return left == right


def assert_same_rows(actual, expected):
    """Assert that DataFrames or lists of tuples match, ignoring order but counting duplicates."""
    actual, expected = (
        sorted(
            collect_rows(rows) if isinstance(rows, DataFrame) else rows, key=_sort_key
        )
        for rows in (actual, expected)
    )
    for actual_row, expected_row in zip(actual, expected):
        assert len(actual_row) == len(expected_row) and all(
            map(_values_match, actual_row, expected_row)
        ), f"{actual_row} != {expected_row}"
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"


def assert_same_table(df, expected):
    """Assert that a DataFrame has the same column names, types and rows as an Arrow table."""
    actual = df.toArrow()
    schemas = [
        dict(zip(table.schema.names, table.schema.types))
        for table in (actual, expected)
    ]
    assert schemas[0] == schemas[1], f"{schemas[0]} != {schemas[1]}"
    assert_same_rows(
        _table_to_tuples(actual), _table_to_tuples(expected.select(actual.schema.names))
    )


def make_zip(members):
    """Build an in-memory ZIP archive from a mapping of member names to text or bytes."""
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        for name, content in members.items():
            archive.writestr(zipfile.ZipInfo(name), content, zipfile.ZIP_DEFLATED)
    return buffer.getvalue()


def write_files(root, files):
    """Write text or bytes to each relative path under ``root`` and return ``root`` as a string."""
    Path(root).mkdir(parents=True, exist_ok=True)
    for key, content in files.items():
        path = Path(root, key)
        path.parent.mkdir(parents=True, exist_ok=True)
        path.write_bytes(content.encode() if isinstance(content, str) else content)
    return str(root)


def read_files(root):
    """Return the contents of every file under ``root``, keyed by relative path."""
    paths = (path for path in Path(root).rglob("*") if path.is_file())
    return {str(path.relative_to(root)): path.read_bytes() for path in paths}


def get_file_versions(root):
    """Return the (inode, mtime) of every file under ``root``, for detecting rewrites."""
    stats = {key: Path(root, key).stat() for key in read_files(root)}
    return {key: (stat.st_ino, stat.st_mtime_ns) for key, stat in stats.items()}
