"""On-disk storage for token ids, compressed per document with a shared Zstandard dictionary.

Short documents compress poorly on their own, and compressed blocks do not support random access.
With a dictionary trained on the corpus's id arrays, each document is stored as a small independent
frame that can be fetched with a single range read. A store directory contains:

- ``dictionary.zdict``: the compression dictionary
- ``shards/NNNNNN.bin``: frames of little-endian ids, concatenated in ascending ``doc_id`` order
- ``index/``: Parquet rows of ``doc_id``, ``start``, ``n_tokens``, ``shard``, ``offset`` and
  ``n_bytes``, where ``start`` is the total token count of all preceding documents
- ``manifest.json``: the id dtype and SHA-256 hashes of the dictionary and tokenizer, written last
"""

from __future__ import annotations

import hashlib
import json
import math
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import chain, pairwise

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count_if,
    floor,
    octet_length,
    pmod,
    xxhash64,
)

from wattbook.llm.batches import sizes_to_offsets
from wattbook.llm.expressions import sanitized_text
from wattbook.llm.token_encoder import TokenEncoder
from wattbook.operators.partitioning import repartition_for_parallelism
from wattbook.scratch import materialize
from wattbook.storage import Folder, qualify_path

_DICTIONARY = "dictionary.zdict"
_MANIFEST = "manifest.json"
_INDEX_SCHEMA = (
    "doc_id long, start long, n_tokens long, shard int, offset long, n_bytes long"
)
_READ_BYTES = 4 << 20


@dataclass(frozen=True)
class StoreLayout:
    """Sharding and compression settings. These affect the files but not the stored token ids.

    The dictionary is trained on a hash-based sample of at most ``sample_docs`` documents, each no
    larger than ``sample_doc_bytes``. Each shard covers about ``shard_text_bytes`` of input text.
    """

    dictionary_bytes: int = 110 << 10
    sample_docs: int = 4000
    sample_doc_bytes: int = 4096
    shard_text_bytes: int = 160 << 20
    level: int = 3


def _shard_key(shard: int) -> str:
    return f"shards/{shard:06d}.bin"


def _train_dictionary(samples: list[bytes], layout: StoreLayout) -> bytes:
    """Train a dictionary, falling back to the raw samples if there are too few to train on."""
    try:
        dictionary = zstandard.train_dictionary(
            layout.dictionary_bytes, samples, level=layout.level
        )
        return dictionary.as_bytes()
    except zstandard.ZstdError:
        return bytes(8) + b"".join(samples)[: layout.dictionary_bytes]


def _group_adjacent_frames(entries: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    """Split sorted index entries into contiguous groups that each fit one bounded range read."""
    shard, offset, size = (
        entries[name].to_numpy() for name in ("shard", "offset", "n_bytes")
    )
    is_contiguous = (np.diff(shard) == 0) & (np.diff(offset) == size[:-1])
    boundaries = (
        np.flatnonzero(~is_contiguous | (np.diff(offset // _READ_BYTES) != 0)) + 1
    )
    return (
        entries[start:stop] for start, stop in pairwise([0, *boundaries, len(entries)])
    )


class TokenStore:
    """Reader and writer for the token store at ``root``."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = qualify_path(spark, root)

    def write(
        self,
        docs: DataFrame,
        encoder: TokenEncoder,
        layout: StoreLayout = StoreLayout(),
    ) -> None:
        """Encode and store the full ``text`` of every row. The directory must be new or empty.

        Null or empty text is stored as just the end-of-document token. Null ``doc_id`` values sort
        first, and rows with duplicate ids are all stored, ordered by text. Other columns are
        ignored, and empty input produces a store with no shards. Shard writes are atomic and
        idempotent: a retried task writes the same bytes to the same path.
        """
        folder = Folder(self.root)
        if folder.children():
            raise FileExistsError(f"{self.root} is not empty")
        texts = docs.select(col("doc_id").cast("long"), "text")
        is_short = octet_length("text") <= layout.sample_doc_bytes
        n_short, n_bytes = texts.agg(
            count_if(is_short), F.sum(octet_length("text"))
        ).first()

        sample_hash = xxhash64("doc_id", "text")
        sample = (
            texts.filter(
                is_short & (pmod(sample_hash, max(1, n_short)) < layout.sample_docs)
            )
            .orderBy(sample_hash)
            .limit(layout.sample_docs)
            .select(sanitized_text().alias("text"))
            .toArrow()
        )
        id_type = encoder.id_type()
        encoded_samples = list(
            encoder.serialiser(id_type)(sample["text"].combine_chunks())
        )
        dictionary = _train_dictionary(encoded_samples, layout)
        folder.write(_DICTIONARY, dictionary)

        n_shards = math.ceil((n_bytes or 0) / layout.shard_text_bytes)
        n_shards = max(n_shards, self.spark.sparkContext.defaultParallelism)
        sorted_docs = texts.repartitionByRange(n_shards, "doc_id").sortWithinPartitions(
            texts.columns
        )
        self._write_index(
            materialize(
                self._write_shards(sorted_docs, encoder, id_type, dictionary, layout)
            )
        )
        manifest = {
            "id_type": id_type,
            "end_id": encoder.end_id,
            "dictionary_sha256": hashlib.sha256(dictionary).hexdigest(),
            "tokenizer_sha256": hashlib.sha256(encoder.definition.encode()).hexdigest(),
        }
        folder.write(_MANIFEST, json.dumps(manifest, indent=2).encode())

    def _write_shards(
        self,
        sorted_docs: DataFrame,
        encoder: TokenEncoder,
        id_type: str,
        dictionary: bytes,
        layout: StoreLayout,
    ) -> DataFrame:
        """Write one shard per partition and return index entries with a shard-relative ``start``."""
        root = self.root

        def write_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            if (first_batch := next(batches, None)) is None:
                return
            # An iterator releases the first batch once it is written; a list would keep it in memory.
            batches = chain(iter([first_batch]), batches)
            first_batch = None
            serialise = encoder.serialiser(id_type)
            shard = TaskContext.get().partitionId()
            compressor = zstandard.ZstdCompressor(
                layout.level,
                zstandard.ZstdCompressionDict(dictionary),
                write_checksum=True,
            )
            n_ids = 0
            n_bytes = 0
            bytes_per_id = np.dtype(id_type).itemsize
            with Folder(root).create(_shard_key(shard)) as file:
                for batch in batches:
                    frame_stats = [
                        (len(ids) // bytes_per_id, file.write(compressor.compress(ids)))
                        for ids in serialise(batch["text"])
                    ]
                    token_counts, frame_sizes = np.array(frame_stats, np.int64).T
                    yield pa.record_batch(
                        {
                            "doc_id": batch["doc_id"],
                            "start": n_ids + sizes_to_offsets(token_counts)[:-1],
                            "n_tokens": token_counts,
                            "shard": np.full(len(batch), shard, np.int32),
                            "offset": n_bytes + sizes_to_offsets(frame_sizes)[:-1],
                            "n_bytes": frame_sizes,
                        }
                    )
                    n_ids, n_bytes = (
                        n_ids + token_counts.sum(),
                        n_bytes + frame_sizes.sum(),
                    )

        return sorted_docs.withColumn("text", sanitized_text()).mapInArrow(
            write_partition, _INDEX_SCHEMA
        )

    def _write_index(self, entries: DataFrame) -> None:
        """Write the index with ``start`` converted to a global token offset.

        The unpartitioned window and the broadcast each handle only one row per shard.
        """
        shard_start = F.sum("ids").over(Window.orderBy("shard")) - col("ids")
        shard_totals = entries.groupBy("shard").agg(F.sum("n_tokens").alias("ids"))
        (
            entries.join(
                broadcast(shard_totals.withColumn("before", shard_start)), "shard"
            )
            .withColumn("start", col("start") + col("before"))
            .select(entries.columns)
            .write.parquet(f"{self.root}/index")
        )

    def index(self) -> DataFrame:
        """Return the index of document locations. Filter it and pass it to `read` for a subset."""
        return self.spark.read.schema(_INDEX_SCHEMA).parquet(f"{self.root}/index")

    def read(self, entries: DataFrame | None = None) -> DataFrame:
        """Read ``doc_id``, ``start`` and ``ids`` for the given index entries, or for all documents.

        ``ids`` are little-endian unsigned 32-bit integers. Fails if the store is incomplete, the
        dictionary checksum does not match the manifest, or a frame is corrupt.
        """
        root, folder = self.root, Folder(self.root)
        if (manifest_bytes := folder.read(_MANIFEST)) is None:
            raise FileNotFoundError(f"{root} holds no finished token store")
        manifest = json.loads(manifest_bytes)
        dictionary = folder.read(_DICTIONARY) or b""
        if hashlib.sha256(dictionary).hexdigest() != manifest["dictionary_sha256"]:
            raise ValueError(f"{root} was written with another dictionary")

        def read_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            store = Folder(root)
            decompressor = zstandard.ZstdDecompressor(
                zstandard.ZstdCompressionDict(dictionary)
            )

            def decode_frame(frame: bytes) -> bytes:
                stored_ids = np.frombuffer(
                    decompressor.decompress(frame), manifest["id_type"]
                )
                return stored_ids.astype("<u4").tobytes()

            for group in chain.from_iterable(map(_group_adjacent_frames, batches)):
                offsets = sizes_to_offsets(group["n_bytes"].to_numpy())
                with store.open(_shard_key(group["shard"][0].as_py())) as file:
                    frames = file.read_at(offsets[-1], group["offset"][0].as_py())
                ids = pa.array(
                    [
                        decode_frame(frames[start:stop])
                        for start, stop in pairwise(offsets)
                    ]
                )
                yield group.select(["doc_id", "start"]).append_column("ids", ids)

        entries = self.index() if entries is None else entries
        bucketed_entries = entries.withColumn(
            "stretch", floor(col("offset") / _READ_BYTES)
        )
        return (
            repartition_for_parallelism(bucketed_entries, "shard", "stretch")
            .sortWithinPartitions("shard", "offset")
            .mapInArrow(read_partition, "doc_id long, start long, ids binary")
        )
