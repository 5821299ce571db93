"""List and read stored objects as DataFrames.

An object table has ``object_key``, ``size_bytes`` and ``modified_at`` columns and takes one of two
forms: a *listing* references the bytes by ``root`` and ``path``, while a *snapshot* holds them in
``content``. Every reader accepts both, and listings are never collected to the driver.
"""

from __future__ import annotations

from collections import deque
from collections.abc import Callable, Iterable, Iterator
from functools import partial

import pyarrow as pa
from pyarrow.fs import FileType
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count_if, lit

from wattbook.functions.clock import unix_seconds_to_market_time
from wattbook.functions.keys import path_to_key
from wattbook.operators.columns import stack
from wattbook.operators.partitioning import repartition_for_parallelism
from wattbook.scratch import materialize_with_metrics
from wattbook.storage import Folder, qualify_path

LOCATION_COLUMNS = ("root", "path", "content")
FOLDERS_PER_TASK = 2_000

_FIRST_BUDGET, _BUDGET_GROWTH = 8, 32
_ENTRY_SCHEMA = "path string, size_bytes long, modified_second long"
_ENTRY_TYPES = {
    "path": pa.string(),
    "size_bytes": pa.int64(),
    "modified_second": pa.int64(),
}
_ENTRIES_PER_BATCH = 10_000
_NANOS_PER_SECOND = 10**9


def _matches_prefix(path: str, prefix: str) -> bool:
    """Return whether ``path`` starts with ``prefix`` or is one of its ancestor folders."""
    return path.startswith(prefix) or (path.endswith("/") and prefix.startswith(path))


def _walk_folders(
    batches: Iterable[pa.RecordBatch],
    root: str,
    wanted: Callable[[str], bool],
    budget: int,
) -> Iterator[pa.RecordBatch]:
    """List up to ``budget`` folders, yielding unvisited folders as entries with a null size."""

    def to_batch(entries: list[tuple]) -> pa.RecordBatch:
        return pa.RecordBatch.from_struct_array(
            pa.array(entries, pa.struct(_ENTRY_TYPES))
        )

    folder = Folder(root)
    pending = deque(path for batch in batches for path in batch["path"].to_pylist())
    files = []
    while pending and budget:
        budget -= 1
        parent = pending.popleft()
        for child in folder.children(parent.removesuffix("/")):
            path = parent + child.base_name
            if child.type == FileType.Directory and wanted(f"{path}/"):
                pending.append(f"{path}/")
            elif child.is_file and wanted(path):
                # Round up so that the timestamp is never earlier than the file's actual arrival.
                files.append(
                    (path, child.size, -(-child.mtime_ns // _NANOS_PER_SECOND))
                )
        if len(files) >= _ENTRIES_PER_BATCH:
            yield to_batch(files)
            files = []
    yield to_batch(files + [(path, None, None) for path in pending])


def walk_objects(
    spark: SparkSession,
    root: str,
    wanted: Callable[[str], bool],
    folders_per_task: int = FOLDERS_PER_TASK,
) -> DataFrame:
    """List the objects under ``root`` whose path and ancestor folders all satisfy ``wanted``.

    A single task lists the first few folders, and the remaining subfolders are distributed across
    tasks. Each round caps the folders listed per task, growing up to ``folders_per_task``, and
    repartitions the unvisited ones so that a large subtree does not cause skew. The listing is
    materialized, so a retried stage sees the same files even if new ones have since arrived.
    """
    root = qualify_path(spark, root)
    is_folder = col("size_bytes").isNull()
    pending = spark.range(0, 1, numPartitions=1).select(lit("").alias("path"))
    listings, folder_limit = [], _FIRST_BUDGET
    while True:
        walk = partial(
            _walk_folders,
            root=root,
            wanted=wanted,
            budget=min(folder_limit, folders_per_task),
        )
        entries, metrics = materialize_with_metrics(
            pending.mapInArrow(walk, _ENTRY_SCHEMA), pending=count_if(is_folder)
        )
        listings.append(entries.filter(~is_folder))
        if not metrics["pending"]:
            break
        pending = repartition_for_parallelism(
            entries.filter(is_folder).select("path"), "path"
        )
        folder_limit *= _BUDGET_GROWTH
    return stack(listings).select(
        path_to_key(col("path")).alias("object_key"),
        "size_bytes",
        unix_seconds_to_market_time(col("modified_second")).alias("modified_at"),
        lit(root).alias("root"),
        "path",
    )


def list_objects(spark: SparkSession, root: str, prefix: str = "") -> DataFrame:
    """List all objects under ``root`` whose key starts with ``prefix``, including empty ones."""
    return walk_objects(spark, root, partial(_matches_prefix, prefix=prefix))


def iter_object_bytes(batch: pa.RecordBatch) -> Iterator[bytes | None]:
    """Yield each object's bytes, or None if it does not exist. Runs on executors."""
    if "content" in batch.schema.names:
        yield from (content.as_py() for content in batch["content"])
        return
    folders = {root: Folder(root) for root in batch["root"].unique().to_pylist()}
    for root, path in zip(batch["root"].to_pylist(), batch["path"].to_pylist()):
        yield folders[root].read(path)


def with_content(objects: DataFrame) -> DataFrame:
    """Convert a listing to a snapshot by reading each object's bytes."""
    if "content" in objects.columns:
        return objects

    def read_content(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            metadata = batch.drop_columns(["root", "path"])
            for index, content in enumerate(iter_object_bytes(batch)):
                column = pa.array([content], pa.binary())
                yield metadata.take([index]).append_column("content", column)

    schema = objects.drop("root", "path").schema.add("content", "binary")
    return repartition_for_parallelism(objects, "path").mapInArrow(read_content, schema)
