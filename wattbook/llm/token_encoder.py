"""Encode text as serialised token ids using a ``tokenizers`` definition file."""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from wattbook.llm.batches import iter_slices, split_words
from wattbook.llm.piece_cache import PieceCache

_SLICE_BYTES = 6 << 20
_WORD_CACHE_SIZE = 1 << 20
_LATIN_LETTERS = "".join(filter(str.isalpha, map(chr, range(256))))
_TRAILING_PUNCTUATION = ("", ".", ",", "!", "?", ":", ";")


def _ids(tokenizer: Tokenizer, text: str) -> list[int]:
    return tokenizer.encode(text, add_special_tokens=False).ids


def _build_word_encoder(tokenizer: Tokenizer) -> Callable[[str], list[int]]:
    """Build a function that encodes a single word as token ids.

    The library spends most of its time on normalisation and pre-tokenization, which reduce to a
    per-character mapping for alphabetic words. A fast path passes these words directly to the
    tokenizer's model. It is used only if it matches the full tokenizer on test words covering
    every supported letter and punctuation suffix.
    """
    word_pattern = re.compile(
        f"([{_LATIN_LETTERS}]+)([{''.join(_TRAILING_PUNCTUATION)}]?)"
    )
    suffix_ids = {suffix: _ids(tokenizer, suffix) for suffix in _TRAILING_PUNCTUATION}
    model = tokenizer.model
    normalizer = tokenizer.normalizer
    pre_tokenizer = tokenizer.pre_tokenizer

    def normalize_letter(letter: str) -> str:
        normalized = normalizer.normalize_str(letter) if normalizer else letter
        pieces = (
            pre_tokenizer.pre_tokenize_str(normalized)
            if pre_tokenizer
            else [(normalized, None)]
        )
        return "".join(piece for piece, _ in pieces)

    translation_table = {
        ord(letter): normalize_letter(letter) for letter in _LATIN_LETTERS
    }

    def encode_fast(word: str) -> list[int]:
        if not (match := word_pattern.fullmatch(word)):
            return _ids(tokenizer, word)
        tokens = model.tokenize(match[1].translate(translation_table))
        return [token.id for token in tokens] + suffix_ids[match[2]]

    stems = (_LATIN_LETTERS, _LATIN_LETTERS[::-1], *_LATIN_LETTERS)
    test_words = (stem + suffix for stem in stems for suffix in _TRAILING_PUNCTUATION)
    if all(encode_fast(word) == _ids(tokenizer, word) for word in test_words):
        return encode_fast
    return lambda word: _ids(tokenizer, word)


@dataclass(frozen=True)
class TokenEncoder:
    """A tokenizer definition and its end-of-document token id.

    Set ``word_by_word`` if the tokenizer discards whitespace and encodes words independently.
    Each distinct word is then encoded once per task, which gives the same ids much faster.
    """

    definition: str
    end_id: int
    word_by_word: bool = False

    @classmethod
    def from_file(
        cls, path: str | Path, end_id: int, word_by_word: bool = False
    ) -> TokenEncoder:
        return cls(Path(path).read_text("utf-8"), end_id, word_by_word)

    def id_type(self) -> str:
        """Return the narrowest NumPy dtype (uint16 or uint32) that fits every token id."""
        ids = Tokenizer.from_str(self.definition).get_vocab().values()
        return "<u2" if max(*ids, self.end_id) < 1 << 16 else "<u4"

    def serialiser(self, id_type: str) -> Callable[[pa.Array], Iterator[bytes]]:
        """Return a function that yields the serialised token ids of each text."""
        tokenizer = Tokenizer.from_str(self.definition)
        end_token = np.array(self.end_id, id_type)
        tokenizer.no_truncation()
        tokenizer.no_padding()

        def serialise_by_text(texts: pa.Array) -> Iterator[bytes]:
            for text in texts:
                yield np.array(
                    _ids(tokenizer, text.as_py()), id_type
                ).tobytes() + end_token.tobytes()

        if not self.word_by_word:
            return serialise_by_text
        encode_word = _build_word_encoder(tokenizer)
        cache = PieceCache(
            lambda words: list(map(encode_word, words)), _WORD_CACHE_SIZE
        )

        def serialise_by_word(texts: pa.Array) -> Iterator[bytes]:
            for row_slice in iter_slices(texts, _SLICE_BYTES):
                ids = cache.encode(split_words(texts[row_slice]))
                values = ids.values.to_numpy().astype(id_type)
                pa.default_memory_pool().release_unused()
                for start, stop in pairwise(ids.offsets.to_numpy()):
                    yield values[start:stop].tobytes() + end_token.tobytes()

        return serialise_by_word
