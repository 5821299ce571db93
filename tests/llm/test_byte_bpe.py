"""Tests comparing chunked byte-level BPE with single-pass tiktoken encoding."""

import hashlib
from functools import cache

import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import PythonException
from pyspark.sql.functions import col, lit

from tests.helpers import assert_same_rows, collect_rows
from tests.llm.corpus import EDGE_CASE_TEXTS, make_docs_df
from wattbook.llm import recipe
from wattbook.llm.byte_bpe import SPLIT_PATTERN, ChunkSettings, PreTokeniser
from wattbook.llm.queries import bpe_round_trip

FRAGMENTS = [
    "'",
    "l",
    "ll",
    "re",
    "s",
    " ",
    "   ",
    "\n",
    "7",
    "é",
    "word",
    "!?",
    "😀",
    "\U000323b0",
]


@pytest.fixture(scope="module")
def bpe():
    return recipe.load_multilingual_bpe()


@pytest.fixture(scope="module")
def one_pass(bpe):
    encoding_kwargs = {
        "pat_str": SPLIT_PATTERN,
        "mergeable_ranks": bpe.ranks,
        "special_tokens": {},
    }
    return tiktoken.Encoding("whole", **encoding_kwargs).encode_ordinary


@cache
def pre_tokeniser(size, overlap):
    return PreTokeniser(ChunkSettings(size, overlap))


def sha256(text):
    return hashlib.sha256(text.encode()).hexdigest()


def test_token_ids_match_tiktoken_and_round_trip(
    spark, corpus_dir, documents, one_pass
):
    expected = []
    for row in documents:
        token_ids = one_pass(row.text or "")
        expected.append(
            (
                row.doc_id,
                len(token_ids),
                sha256(",".join(map(str, token_ids))),
                sha256(row.text or ""),
            )
        )
    assert_same_rows(bpe_round_trip(spark, corpus_dir), expected)


@settings(max_examples=1_500, deadline=None)
@given(
    st.lists(st.sampled_from(FRAGMENTS), max_size=30).map("".join),
    st.sampled_from([(1, 0), (2, 5), (5, 0), (7, 3), (6, 12)]),
)
def test_chunked_split_matches_single_pass_for_any_chunk_boundary(text, chunk_params):
    splitter = pre_tokeniser(*chunk_params)
    scans = [splitter.scan(chunk) for chunk in splitter.chunks(text)]
    assert splitter.stitch(text, scans) == splitter.split(text)


def test_handles_small_chunks_duplicate_rows_null_ids_and_column_collisions(
    spark, bpe, one_pass
):
    texts = [*EDGE_CASE_TEXTS, *EDGE_CASE_TEXTS, " " * 99 + "they'll " * 9]
    colliding_cols = ["key", "Scans", "chunk", "a.b", "token_ids"]
    docs = make_docs_df(spark, [(None, text) for text in texts])
    docs = docs.withColumns(dict.fromkeys(colliding_cols, lit("mine")))
    encoded_df = bpe.encode(docs, ChunkSettings(size=11, overlap=6))
    assert encoded_df.columns == docs.columns
    assert_same_rows(
        encoded_df.select("text", "key", "token_ids"),
        [(text, "mine", one_pass(text or "")) for text in texts],
    )


def test_decode_returns_raw_bytes_and_rejects_unknown_ids(spark, bpe):
    def decode_ids(*rows):
        ids_df = spark.createDataFrame(
            [(row,) for row in rows], "ids array<int>"
        ).coalesce(1)
        return [value for value, in collect_rows(ids_df.select(bpe.decode(col("ids"))))]

    assert decode_ids([bpe.ranks[b"a"], bpe.ranks[b"\xe9"]], [], None) == [
        b"a\xe9",
        b"",
        None,
    ]
    with pytest.raises(PythonException):
        decode_ids([10**6])


def test_handles_empty_input(spark, bpe):
    assert bpe.encode(make_docs_df(spark, [])).collect() == []
