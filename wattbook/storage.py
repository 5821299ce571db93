"""Access files by exact name on any Arrow filesystem: local, HDFS, S3, GCS or Azure.

Spark's file sources skip empty files and names that start with ``_``, and its writers
generate their own file names. Tasks use `Folder` to avoid both limitations.
"""

from __future__ import annotations

import os
import posixpath
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager, suppress
from urllib.parse import urlsplit

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import SparkSession

_ARROW_SCHEMES = {"s3a": "s3", "s3n": "s3"}
_TEMP_SUFFIX = ".wattbook-draft"


def qualify_path(spark: SparkSession, path: str | os.PathLike) -> str:
    """Resolve ``path`` to the fully qualified URI Spark would use, so Spark and Arrow agree."""
    default_fs = spark.sparkContext._jsc.hadoopConfiguration().get("fs.defaultFS")
    return to_uri(os.fspath(path), default_fs)


def to_uri(path: str, default_fs: str) -> str:
    """Convert ``path`` to a URI, filling in a missing scheme and host from ``default_fs``."""
    parsed = urlsplit(path)
    default = urlsplit(default_fs)
    if default.scheme == "file" and not parsed.scheme:
        return f"file://{os.path.abspath(path)}"
    if parsed.netloc or parsed.scheme not in ("", default.scheme):
        return path.rstrip("/")
    fs_path = path.removeprefix(f"{default.scheme}:").removeprefix("//")
    if not fs_path.startswith("/"):
        raise ValueError(f"{path!r} must be an absolute path or a URI")
    return f"{default.scheme}://{default.netloc}{fs_path.rstrip('/')}"


class Folder:
    """A root directory in storage. Keys are slash-separated and cannot escape the root."""

    def __init__(self, uri: str):
        self.uri = uri.rstrip("/")
        scheme, authority = urlsplit(uri)[:2]
        path = self.uri.removeprefix(f"{scheme}:").removeprefix(f"//{authority}")
        if scheme in ("", "file"):
            self._store = fs.LocalFileSystem()
            self._base = os.path.abspath(path)
        else:
            store_uri = f"{_ARROW_SCHEMES.get(scheme, scheme)}://{authority}"
            self._store, bucket = fs.FileSystem.from_uri(store_uri)
            self._base = bucket.rstrip("/") + path

    def _path(self, key: str) -> str:
        if not key:
            return self._base
        if any(segment in ("", ".", "..") for segment in key.split("/")):
            raise ValueError(f"key {key!r} does not name a place under {self.uri}")
        return f"{self._base}/{key}"

    def exists(self, key: str = "") -> bool:
        return self._store.get_file_info(self._path(key)).type != fs.FileType.NotFound

    def children(self, key: str = "") -> list[fs.FileInfo]:
        """List the direct children of ``key``, excluding temporary files left by killed tasks."""
        entries = self._store.get_file_info(
            fs.FileSelector(self._path(key), allow_not_found=True)
        )
        return [child for child in entries if not child.path.endswith(_TEMP_SUFFIX)]

    def read(self, key: str) -> bytes | None:
        """Return a file's bytes, or None if it does not exist. All other errors propagate."""
        try:
            with self._store.open_input_stream(
                self._path(key), compression=None
            ) as stream:
                return stream.read()
        except FileNotFoundError:
            return None

    def open(self, key: str) -> pa.NativeFile:
        """Open a file for random-access reading."""
        return self._store.open_input_file(self._path(key))

    def make_folder(self, key: str) -> None:
        self._store.create_dir(self._path(key))

    def write(self, key: str, content: bytes) -> None:
        with self.create(key) as stream:
            stream.write(content)

    @contextmanager
    def create(self, key: str) -> Iterator[pa.NativeFile]:
        """Yield a stream that writes a file atomically, replacing any existing version."""
        target = self._path(key)
        parent = posixpath.dirname(target)
        temp_path = f"{parent}/.{uuid.uuid4().hex}{_TEMP_SUFFIX}"
        self._store.create_dir(parent)
        try:
            with self._store.open_output_stream(temp_path, compression=None) as stream:
                yield stream
            self._store.move(temp_path, target)
        except BaseException:
            with suppress(OSError):
                self._store.delete_file(temp_path)
            raise

    def new_subfolder(self, prefix: str) -> tuple[str, Callable[[], None]]:
        """Create a uniquely named subfolder and return its name and a function that removes it."""
        name = f"{prefix}-{uuid.uuid4().hex}"
        self.make_folder(name)

        def remove() -> None:
            with suppress(OSError):
                self._store.delete_dir(self._path(name))

        return name, remove
