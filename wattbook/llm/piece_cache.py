"""Tokenization cache that avoids re-encoding repeated pieces of text."""

from __future__ import annotations

from collections.abc import Callable, Iterable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

_ID_LIST_TYPE = pa.list_(pa.int32())
_PIECES_PER_CALL = 10_000


class PieceCache:
    """Cache of token ids for up to ``capacity`` pieces, stored as two compact Arrow arrays."""

    def __init__(
        self, encode: Callable[[list[str]], Iterable[list[int]]], capacity: int
    ):
        self._encode, self._capacity = encode, capacity
        self._pieces = pa.array([], pa.string())
        self._ids = pa.array([], _ID_LIST_TYPE)

    def _places_of(self, unique_pieces: pa.Array) -> np.ndarray:
        """Return the cache index of each piece, or -1 on a cache miss.

        The hash table is built only from ``unique_pieces``, not from the whole cache.
        """
        matches = pc.index_in(self._pieces, unique_pieces).fill_null(-1).to_numpy()
        cache_indices = np.full(len(unique_pieces), -1, np.int32)
        cache_indices[matches[matches >= 0]] = np.flatnonzero(matches >= 0)
        return cache_indices

    def encode(self, texts: pa.ListArray) -> pa.ListArray:
        """Return the token ids for each text, given as a list of pieces."""
        n_cached = len(self._pieces)
        dict_encoded = texts.flatten().dictionary_encode()
        cache_indices = self._places_of(dict_encoded.dictionary)
        is_miss = cache_indices < 0
        cache_indices[is_miss] = n_cached + np.arange(is_miss.sum())
        pieces = pa.concat_arrays(
            [self._pieces, dict_encoded.dictionary.filter(is_miss)]
        )
        new_ids = [
            pa.array(
                self._encode(pieces[start : start + _PIECES_PER_CALL].to_pylist()),
                _ID_LIST_TYPE,
            )
            for start in range(n_cached, len(pieces), _PIECES_PER_CALL)
        ]
        ids = pa.concat_arrays([self._ids, *new_ids])
        # Frequent pieces tend to appear first, so keep the older half of the cache on overflow.
        n_retained = (
            len(pieces) if len(pieces) <= self._capacity else self._capacity // 2
        )
        self._pieces, self._ids = pieces[:n_retained], ids[:n_retained]

        ids_by_piece = ids.take(cache_indices[dict_encoded.indices.to_numpy()])
        return pa.ListArray.from_arrays(
            ids_by_piece.offsets.take(texts.offsets), ids_by_piece.values
        )
