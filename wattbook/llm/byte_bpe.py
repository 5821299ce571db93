"""Byte-level BPE encoding and decoding, with long texts pre-tokenised in overlapping chunks.

BPE merges never cross the piece boundaries produced by the split pattern, but each boundary
depends on the preceding text. Long texts are therefore split into overlapping chunks, which
separate tasks scan from arbitrary offsets. The pattern has no lookbehind, so once a chunk's scan
reaches a true boundary, all its later boundaries are also correct. Chunks are stitched at those
boundaries before encoding, so the token ids match those from a single scan of the full text.
"""

from __future__ import annotations

import base64
import sys
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import regex
import tiktoken
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    arrow_udf,
    col,
    collect_list,
    octet_length,
    posexplode,
    sha2,
    sort_array,
    struct,
    unhex,
    zeroifnull,
)

from wattbook.llm.batches import sizes_to_offsets, iter_slices
from wattbook.llm.expressions import unique_column_name, sanitized_text
from wattbook.llm.piece_cache import PieceCache
from wattbook.operators.partitioning import prepare_skewed_join

# The split pattern that the public byte-level vocabularies were trained with.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
# A boundary is final once this many characters follow it.
_LOOKAHEAD = 3
_SLICE_BYTES = 2 << 20
_PIECE_CACHE_SIZE = 1 << 18
_PIECE_LIST_TYPE = pa.list_(pa.string())

# Batches of (texts, chunk scans). The scans are null for texts that were not chunked.
_ScannedBatches = Iterator[tuple[pa.Array, pa.Array]]


@dataclass(frozen=True)
class ChunkSettings:
    """Chunk stride (``size``) and extra ``overlap``, in characters. Neither affects token ids."""

    size: int = 1 << 15
    overlap: int = 256

    def __post_init__(self) -> None:
        if self.size < 1 or self.overlap < 0:
            raise ValueError("chunks need a positive size and no negative overlap")


def _build_encoding(pattern: str, ranks: dict[bytes, int]) -> tiktoken.Encoding:
    return tiktoken.Encoding(
        "", pat_str=pattern, mergeable_ranks=ranks, special_tokens={}
    )


def _find_newer_unicode_chars() -> frozenset[str]:
    """Return letters and digits added after the Unicode version that ``tiktoken`` uses."""
    code_points = np.r_[:0xD800, 0xE000 : sys.maxunicode + 1].astype("<u4")
    all_chars = code_points.tobytes().decode("utf-32-le")
    pattern = r"[\p{L}\p{N}]"
    encoding = _build_encoding(pattern, {bytes([byte]): byte for byte in range(256)})
    known_chars = encoding.decode(encoding.encode_ordinary(all_chars))
    return frozenset(regex.findall(pattern, all_chars)).difference(known_chars)


class PreTokeniser:
    """Splits text into `SPLIT_PATTERN` pieces, in a single pass or by stitching chunk scans."""

    def __init__(self, chunking: ChunkSettings):
        self.chunking = chunking
        self._newer = _find_newer_unicode_chars()
        self._pattern = regex.compile(SPLIT_PATTERN)

    def _as_scanned(self, text: str) -> str:
        """Replace letters and digits unknown to ``tiktoken`` with U+FFFD so they match as symbols."""
        if text.isascii() or self._newer.isdisjoint(text):
            return text
        return "".join("\ufffd" if char in self._newer else char for char in text)

    def chunks(self, text: str) -> list[str]:
        size = self.chunking.size
        overlap = self.chunking.overlap
        return [
            text[start : start + size + overlap] for start in range(0, len(text), size)
        ]

    def scan(self, chunk: str) -> list[int]:
        """Return the piece lengths of a chunk, treating it as a standalone text."""
        return list(
            map(len, self._pattern.findall(self._as_scanned(chunk), concurrent=False))
        )

    def split(self, text: str) -> list[str]:
        """Split a text into pieces in a single pass."""
        if self._as_scanned(text) is text:
            return self._pattern.findall(text, concurrent=False)
        return [
            text[start:stop]
            for start, stop in pairwise(sizes_to_offsets(self.scan(text)))
        ]

    def stitch(self, text: str, scans: list[np.ndarray]) -> list[str]:
        """Split a text into pieces using the `scan` result for each of its `chunks`.

        The last confirmed boundary almost always appears in the next chunk too. If not (e.g.
        inside a piece longer than the overlap), scanning resumes from it until they resynchronise.
        """
        masked_text, boundaries = self._as_scanned(text), [0]
        for chunk_index, lengths in enumerate(scans):
            candidates = chunk_index * self.chunking.size + sizes_to_offsets(lengths)
            if candidates[-1] < len(text):
                candidates = candidates[candidates <= candidates[-1] - _LOOKAHEAD]
            while len(candidates) and boundaries[-1] < candidates[-1]:
                index = np.searchsorted(candidates, boundaries[-1])
                if candidates[index] == boundaries[-1]:
                    boundaries += candidates[index + 1 :].tolist()
                else:
                    boundaries.append(
                        self._pattern.match(masked_text, boundaries[-1]).end()
                    )
        return [text[start:stop] for start, stop in pairwise(boundaries)]


def _scan_chunks(texts: DataFrame, splitter: PreTokeniser) -> DataFrame:
    """Scan long texts and return one row per distinct ``key``, with ``scans`` in chunk order."""

    @arrow_udf("array<string>")
    def split_into_chunks(column: pa.Array) -> pa.Array:
        return pa.array(
            (splitter.chunks(text.as_py()) for text in column), pa.list_(pa.string())
        )

    @arrow_udf("array<int>")
    def scan(chunks: pa.Array) -> pa.Array:
        scans = [np.array(splitter.scan(chunk.as_py()), np.int32) for chunk in chunks]
        return pa.array(scans, pa.list_(pa.int32()))

    return (
        texts.select(
            "key", posexplode(split_into_chunks("text")).alias("number", "chunk")
        )
        # A single shuffle distributes chunks across tasks and deduplicates those of identical texts.
        .distinct()
        .select("key", struct("number", scan("chunk").alias("lengths")).alias("scan"))
        .groupBy("key")
        .agg(sort_array(collect_list("scan"))["lengths"].alias("scans"))
    )


def _with_scans(docs: DataFrame, splitter: PreTokeniser) -> tuple[DataFrame, str]:
    """Add a scans column for texts longer than one chunk. Return the DataFrame and column name."""
    key_col = unique_column_name(docs, "key")
    scans_col = unique_column_name(docs, "scans")
    is_long = zeroifnull(octet_length("text")) > splitter.chunking.size
    long_docs = docs.filter(is_long).withColumn(key_col, unhex(sha2("text", 256)))
    scanned = _scan_chunks(
        long_docs.select(key_col, sanitized_text()).toDF("key", "text"), splitter
    )
    long_docs = long_docs.join(
        prepare_skewed_join(scanned.toDF(key_col, scans_col)), key_col
    ).drop(key_col)
    return (
        docs.filter(~is_long).unionByName(long_docs, allowMissingColumns=True),
        scans_col,
    )


@dataclass(frozen=True)
class ByteBpe:
    """A byte-level BPE vocabulary mapping each token's bytes to its rank, which is also its id."""

    ranks: dict[bytes, int]

    @classmethod
    def from_file(cls, path: str | Path) -> ByteBpe:
        """Load a vocabulary file with one Base64-encoded token and its rank per line."""
        lines = (
            line.split()
            for line in Path(path).read_bytes().splitlines()
            if line.strip()
        )
        return cls({base64.b64decode(token): int(rank) for token, rank in lines})

    def _encoder(
        self, splitter: PreTokeniser
    ) -> Callable[[_ScannedBatches], Iterator[pa.ListArray]]:
        ranks = self.ranks

        def pre_tokenise(text: pa.Scalar, scans: pa.ListScalar) -> list[str]:
            if not scans.is_valid:
                return splitter.split(text.as_py())
            return splitter.stitch(
                text.as_py(), [scan.values.to_numpy() for scan in scans]
            )

        def encode(batches: _ScannedBatches) -> Iterator[pa.Array]:
            encode_piece = _build_encoding("(?s).+", ranks).encode_ordinary
            cache = PieceCache(
                lambda uncached: list(map(encode_piece, uncached)), _PIECE_CACHE_SIZE
            )
            for texts, scans in batches:
                for row_slice in iter_slices(texts, _SLICE_BYTES):
                    pieces = map(pre_tokenise, texts[row_slice], scans[row_slice])
                    yield cache.encode(
                        pa.array(pieces, _PIECE_LIST_TYPE, size=len(texts[row_slice]))
                    )

        return encode

    def _decoder(self) -> Callable[[pa.ListArray], pa.Array]:
        tokens: list[bytes | None] = [None] * (max(self.ranks.values()) + 1)
        for token, rank in self.ranks.items():
            tokens[rank] = token
        tokens_by_id = pa.array(tokens, pa.binary())

        def decode_row(ids: pa.ListScalar) -> bytes | None:
            if not ids.is_valid:
                return None
            row_tokens = tokens_by_id.take(ids.values)
            if row_tokens.null_count:
                raise ValueError("an id is null or not in the vocabulary")
            return row_tokens.buffers()[2][
                : row_tokens.total_values_length
            ].to_pybytes()

        def decode(ids: pa.Array) -> pa.Array:
            return pa.array(map(decode_row, ids), pa.binary(), size=len(ids))

        return decode

    def encode(
        self, docs: DataFrame, chunking: ChunkSettings = ChunkSettings()
    ) -> DataFrame:
        """Encode each row's full ``text`` into a ``token_ids`` column, without special tokens.

        Null or empty text yields no tokens. Texts that fit in one chunk are never shuffled. Rows
        are encoded independently and need no id column, so duplicate rows get identical token ids
        and empty input yields empty output. Other columns are preserved, but an existing
        ``token_ids`` column is overwritten.
        """
        splitter = PreTokeniser(chunking)
        scanned_docs, scans_col = _with_scans(docs, splitter)
        encode_udf = arrow_udf(self._encoder(splitter), "array<int>")
        return scanned_docs.withColumn(
            "token_ids", encode_udf(sanitized_text(), scans_col)
        ).drop(scans_col)

    def decode(self, token_ids: Column) -> Column:
        """Decode token ids to bytes. A null array returns null; an unknown or null id raises.

        The result is binary because a slice of token ids can end within a multi-byte character.
        """
        return arrow_udf(self._decoder(), "binary")(token_ids)

    def round_trip(
        self, docs: DataFrame, chunking: ChunkSettings = ChunkSettings()
    ) -> DataFrame:
        """Encode and decode in a single Python worker, adding ``token_ids`` and ``decoded``."""
        splitter = PreTokeniser(chunking)
        encode = self._encoder(splitter)
        decode = self._decoder()

        @arrow_udf("token_ids array<int>, decoded binary")
        def encode_and_decode(batches: _ScannedBatches) -> Iterator[pa.Array]:
            for ids in encode(batches):
                yield pa.StructArray.from_arrays(
                    [ids, decode(ids)], ["token_ids", "decoded"]
                )

        (scanned_docs, scans_col), result_col = _with_scans(
            docs, splitter
        ), unique_column_name(docs, "both")
        return (
            scanned_docs.withColumn(
                result_col, encode_and_decode(sanitized_text(), scans_col)
            )
            .withColumns(
                {name: col(result_col)[name] for name in ("token_ids", "decoded")}
            )
            .drop(scans_col, result_col)
        )
