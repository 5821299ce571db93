"""Pack word sequences into compressed batches to reduce shuffle size.

A Spark row is several times larger than the few words in one sequence. To avoid this overhead,
all sequences from a batch of texts that map to one bucket are compressed into one row, a *parcel*.
"""

from __future__ import annotations

from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard

from wattbook.llm.batches import sizes_to_offsets

PARCEL_SCHEMA = "bucket long, sequences binary, numbers binary"


def hash_to_bucket(hashes: np.ndarray, n_buckets: int) -> np.ndarray:
    return (hashes % np.uint64(n_buckets)).view(np.int64)


def pack_by_bucket(
    buckets: np.ndarray, sequences: pa.Array, values: np.ndarray
) -> dict[str, pa.Array]:
    """Return the columns of one parcel per bucket, storing a 32-bit value with each sequence."""
    order = pc.sort_indices(pa.array(buckets)).to_numpy()
    bucket_sizes = np.bincount(buckets)
    nonempty_buckets = np.flatnonzero(bucket_sizes)
    offsets, values = sizes_to_offsets(bucket_sizes[nonempty_buckets]), values[
        order
    ].astype("<u4")
    texts = pc.binary_join(
        pa.ListArray.from_arrays(offsets, sequences.take(order)), "\n"
    )
    # Split into byte planes: small integers compress best with their bytes grouped by position.
    byte_planes = (
        values[start:stop].view(np.uint8).reshape(-1, 4).T.tobytes()
        for start, stop in pairwise(offsets)
    )
    compress = zstandard.ZstdCompressor(level=1).compress
    return {
        "bucket": pa.array(nonempty_buckets, pa.int64()),
        "sequences": pa.array(
            [compress(text.as_buffer()) for text in texts], pa.binary()
        ),
        "numbers": pa.array(map(compress, byte_planes), pa.binary()),
    }


def unpack(parcels: pa.Table) -> tuple[pa.Array, list[np.ndarray]]:
    """Return the concatenated sequences of all parcels and one array of values per parcel."""
    decompress = zstandard.ZstdDecompressor().decompress
    texts = pa.array(map(decompress, parcels["sequences"].to_pylist()), pa.string())
    values = [
        np.frombuffer(decompress(byte_planes), np.uint8)
        .reshape(4, -1)
        .T.ravel()
        .view("<u4")
        for byte_planes in parcels["numbers"].to_pylist()
    ]
    return pc.split_pattern(texts, "\n").values, values
