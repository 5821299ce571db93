"""Write files to explicit object keys directly from executor tasks.

Each file is written under a temporary name and renamed once complete. A lost or retried task
therefore leaves either the old file or the new one, and any failure fails the job.
"""

from __future__ import annotations

import gzip
from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    concat,
    explode,
    lit,
    split,
    transform,
    xxhash64,
)

from wattbook.functions.keys import key_to_path
from wattbook.operators.partitioning import repartition_for_parallelism
from wattbook.sources.objects import LOCATION_COLUMNS, iter_object_bytes
from wattbook.storage import Folder, qualify_path

_GZIP_LEVEL = 6


def _in_every_task(
    df: DataFrame, write: Callable[[Iterable[pa.RecordBatch]], None]
) -> None:
    """Call ``write`` on each partition's Arrow batches, like ``foreachPartition``."""

    def process_partition(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        write(batches)
        return iter(())

    df.mapInArrow(process_partition, "nothing int").write.format("noop").mode(
        "append"
    ).save()


def copy_objects(objects: DataFrame, root: str, target: Column) -> None:
    """Copy each object's bytes to its ``target`` path under ``root``."""
    root = qualify_path(objects.sparkSession, root)

    def write_partition(batches: Iterable[pa.RecordBatch]) -> None:
        folder = Folder(root)
        for batch in batches:
            for key, content in zip(
                batch["target"].to_pylist(), iter_object_bytes(batch)
            ):
                if content is None:
                    raise FileNotFoundError(f"the source of {key} no longer exists")
                folder.write(key, content)

    location_columns = [name for name in LOCATION_COLUMNS if name in objects.columns]
    copy_manifest = objects.select(target.alias("target"), *location_columns)
    Folder(root).make_folder("")
    _in_every_task(
        repartition_for_parallelism(copy_manifest, "target"), write_partition
    )


def restore_snapshot(
    snapshot: DataFrame, root: str, key: Column, only: Column | None = None
) -> DataFrame:
    """Restore a snapshot's objects under ``root`` and return their listing.

    ``only`` is an optional filter on the objects. Each path is derived from ``key`` by
    `key_to_path`. The listing preserves the snapshot's ``modified_at``, which most object stores
    do not let a writer set.
    """
    segments = split(key, "/")
    parent_folders = transform(
        segments, lambda _, i: array_join(F.slice(segments, 1, i), "/")
    )
    folders = snapshot.select(explode(parent_folders).alias("folder")).distinct()
    objects_with_paths = (
        (snapshot if only is None else snapshot.filter(only))
        .join(folders, key == col("folder"), "left")
        .withColumn("path", key_to_path(key, col("folder").isNotNull()))
    )
    copy_objects(objects_with_paths, root, col("path"))
    listing = objects_with_paths.withColumn(
        "root", lit(qualify_path(snapshot.sparkSession, root))
    )
    return listing.drop("content", "folder")


def _concat_lines_by_key(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[tuple[str, pa.Buffer]]:
    """Concatenate consecutive lines with the same output key within each batch."""
    for batch in batches:
        runs = pc.run_end_encode(batch["output_key"])
        offsets = pa.array([0, *runs.run_ends.to_pylist()], pa.int32())
        lines = pa.ListArray.from_arrays(offsets, batch["line"].cast(pa.string()))
        for key, text in zip(runs.values.to_pylist(), pc.binary_join(lines, "")):
            yield key, text.as_buffer()


def write_keyed_files(
    df: DataFrame,
    root: str,
    get_header: Callable[[str], str],
    line: Column,
    sort_columns: Sequence[Column],
    dealt: bool = False,
) -> None:
    """Write one gzip text file per ``output_key``: a header followed by each row's ``line``.

    A row with a null line only ensures that its file is created. Rows are sorted by Spark and
    streamed to the file batch by batch, so no file has to fit in memory. Set ``dealt`` to skip the
    shuffle when ``df`` is already partitioned by ``output_key`` alone.
    """
    root = qualify_path(df.sparkSession, root)

    def write_partition(batches: Iterable[pa.RecordBatch]) -> None:
        folder = Folder(root)
        for key, chunks in groupby(_concat_lines_by_key(batches), itemgetter(0)):
            with (
                folder.create(key) as stream,
                gzip.GzipFile("", "wb", _GZIP_LEVEL, stream, mtime=0) as file,
            ):
                file.write(f"{get_header(key)}\n".encode())
                for _, chunk in chunks:
                    file.write(chunk)

    terminated_line = coalesce(concat(line, lit("\n")), lit(""))
    sorted_df = (df if dealt else df.repartition("output_key")).sortWithinPartitions(
        xxhash64("output_key"), "output_key", *sort_columns
    )
    _in_every_task(
        sorted_df.select("output_key", terminated_line.alias("line")), write_partition
    )
