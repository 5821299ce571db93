"""Word shingles, b-bit MinHash signatures and multi-index hashing keys.

The index follows Norouzi, Punjani and Fleet, "Fast Search in Hamming Space with Multi-Index
Hashing" (2012). Distance is the number of b-bit symbols in which two signatures differ.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from itertools import combinations, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from wattbook.llm.batches import sizes_to_offsets, splitmix64_mix, split_words


def _hash_windows(word_hashes: np.ndarray, window_size: int) -> np.ndarray:
    n_windows = max(0, len(word_hashes) - window_size + 1)
    hashes = word_hashes[:n_windows]
    for shift in range(1, window_size):
        hashes = splitmix64_mix(hashes) + word_hashes[shift : shift + n_windows]
    return hashes


def _sorted_unique(values: np.ndarray) -> np.ndarray:
    values = np.sort(values)
    is_first = np.ones(len(values), bool)
    is_first[1:] = values[1:] != values[:-1]
    return values[is_first]


def compute_shingle_sets(texts: pa.Array, shingle_size: int) -> list[np.ndarray]:
    """Return the sorted 64-bit hashes of each text's distinct shingles of ``shingle_size`` words.

    Only ASCII letters are lowercased. A text with fewer than ``shingle_size`` words produces one
    shingle, and a text with no words produces none.
    """
    words = split_words(pc.ascii_lower(texts))
    encoded = words.values.dictionary_encode()
    vocabulary = encoded.dictionary.cast(pa.binary()).to_numpy(zero_copy_only=False)
    word_hashes = np.fromiter(
        map(xxhash.xxh3_64_intdigest, vocabulary), np.uint64, len(vocabulary)
    )
    word_hashes = word_hashes[encoded.indices.to_numpy()]
    shingle_hashes = _hash_windows(word_hashes, shingle_size)
    return [
        (
            _sorted_unique(shingle_hashes[start : stop - shingle_size + 1])
            if stop - start >= shingle_size
            else _hash_windows(word_hashes[start:stop], stop - start)
        )
        for start, stop in pairwise(words.offsets.to_numpy().tolist())
    ]


@dataclass(frozen=True)
class SignatureLayout:
    """Layout of a signature: ``chunks`` times ``chunk_size`` MinHash values of ``bits`` bits each.

    By the pigeonhole principle, two signatures within `radius` have a chunk in which at most
    ``chunk_errors`` symbols differ. One key is generated for each way of omitting that many
    symbols from a chunk, so such signatures always share a key.
    """

    chunks: int
    chunk_size: int
    chunk_errors: int = 1
    bits: int = 16

    def __post_init__(self) -> None:
        if self.chunks < 1 or not 0 <= self.chunk_errors < self.chunk_size:
            raise ValueError("a signature needs a chunk with more symbols than errors")
        if not 1 <= self.bits <= 16:
            raise ValueError("a symbol has 1 to 16 bits")

    @classmethod
    def for_similarity(
        cls, similarity: float, miss_rate: float = 1e-5, max_size: int = 128
    ) -> SignatureLayout:
        """Return a layout that meets ``miss_rate``, preferring longer chunks, then fewer chunks."""
        for chunk_size in range(max_size, 1, -1):
            for n_chunks in range(1, max_size // chunk_size + 1):
                if (layout := cls(n_chunks, chunk_size)).miss_rate(
                    similarity
                ) <= miss_rate:
                    return layout
        raise ValueError(
            f"{max_size} symbols are too few for a similarity of {similarity}"
        )

    @property
    def size(self) -> int:
        return self.chunks * self.chunk_size

    @property
    def radius(self) -> int:
        """The maximum Hamming distance at which two signatures are guaranteed to share a key."""
        return self.chunks * (self.chunk_errors + 1) - 1

    def miss_rate(self, similarity: float) -> float:
        """Return the probability that signature distance exceeds `radius` at a Jaccard similarity."""
        p_mismatch = (1 - similarity) * (1 - 2.0**-self.bits)
        return sum(
            math.comb(self.size, n)
            * p_mismatch**n
            * (1 - p_mismatch) ** (self.size - n)
            for n in range(self.radius + 1, self.size + 1)
        )

    def sign(self, shingle_sets: list[np.ndarray]) -> np.ndarray:
        """Compute one MinHash signature row per shingle set. Empty sets get all zeros."""
        sizes = np.array([len(shingles) for shingles in shingle_sets])
        shingles = np.concatenate(shingle_sets)
        offsets = sizes_to_offsets(sizes)[:-1][sizes > 0]
        factors = splitmix64_mix(
            np.arange(1, self.size + 1, dtype=np.uint64)
        ) | np.uint64(1)
        min_hashes = np.stack(
            [np.minimum.reduceat(shingles * factor, offsets) for factor in factors]
        )
        signatures = np.zeros((len(shingle_sets), self.size), "<u2")
        signatures[sizes > 0] = splitmix64_mix(min_hashes).T >> np.uint64(
            64 - self.bits
        )
        return signatures

    def unpack(self, signatures: pa.Array | pa.ChunkedArray) -> np.ndarray:
        """Decode binary signatures into an array with one row of symbols per signature."""
        return np.frombuffer(b"".join(signatures.to_pylist()), "<u2").reshape(
            -1, self.size
        )

    def keys(self, signatures: np.ndarray) -> np.ndarray:
        """Return a row of 64-bit keys per signature, one per chunk and set of omitted positions."""
        positions = np.arange(1, self.size + 1, dtype=np.uint64) << np.uint64(16)
        symbol_hashes = splitmix64_mix(positions | signatures).reshape(
            -1, self.chunks, self.chunk_size
        )
        position_subsets = combinations(
            range(self.chunk_size), self.chunk_size - self.chunk_errors
        )
        return np.hstack(
            [
                symbol_hashes[:, :, list(subset)].sum(axis=2)
                for subset in position_subsets
            ]
        ).view(np.int64)
