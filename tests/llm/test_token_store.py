"""Test the token store against direct tokenizer output. The corrupt files are synthetic."""

import hashlib
import json
import os
import random
import zlib
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
import zstandard
from pyspark.errors import PythonException
from pyspark.sql.functions import col, lit
from tokenizers import Tokenizer

from tests.helpers import assert_same_rows, read_files, collect_rows, write_files
from tests.llm.corpus import TextGenerator, make_docs_df
from wattbook.llm import recipe
from wattbook.llm.piece_cache import PieceCache
from wattbook.llm.queries import stored_token_ids
from wattbook.llm.token_encoder import TokenEncoder
from wattbook.llm.token_store import StoreLayout, TokenStore


def build_expected_rows(encoder, rows):
    tokenizer = Tokenizer.from_str(encoder.definition)
    start = 0
    for doc_id, text, *_ in rows:
        ids = [
            *tokenizer.encode(text or "", add_special_tokens=False).ids,
            encoder.end_id,
        ]
        yield doc_id, start, np.array(ids, "<u4").tobytes()
        start += len(ids)


@pytest.fixture(scope="module")
def short_texts():
    generator = TextGenerator(1)
    return [(doc_id, generator.text(25)) for doc_id in range(400)]


@pytest.fixture(scope="module")
def root(spark, short_texts, tmp_path_factory):
    store_dir = tmp_path_factory.mktemp("tokens")
    layout = StoreLayout(dictionary_bytes=8_192)
    TokenStore(spark, str(store_dir)).write(
        make_docs_df(spark, short_texts), recipe.load_word_bpe(), layout
    )
    return store_dir


def test_stored_ids_match_tokenizer_output(spark, corpus_dir, documents):
    expected = [
        (doc_id, start, len(ids) // 4, zlib.crc32(ids))
        for doc_id, start, ids in build_expected_rows(
            recipe.load_word_bpe(), sorted(documents)
        )
    ]
    assert_same_rows(stored_token_ids(spark, corpus_dir), expected)


def test_per_word_encoding_matches_full_text_encoding_on_random_input():
    rng = random.Random(1)
    alphabet = [*map(chr, range(0x180)), *"aeiou .,'" * 30, "\u0301", "'s"]
    texts = ["".join(rng.choices(alphabet, k=200)) for _ in range(500)]
    encoder = recipe.load_word_bpe()
    expected = [ids for _, _, ids in build_expected_rows(encoder, enumerate(texts))]
    assert list(encoder.serialiser("<u4")(pa.array(texts))) == expected


def test_frames_decompress_independently_and_dictionary_improves_compression(
    spark, root, short_texts
):
    files = read_files(root)
    manifest = json.loads(files["manifest.json"])
    assert (
        manifest["dictionary_sha256"]
        == hashlib.sha256(files["dictionary.zdict"]).hexdigest()
    )
    decompressor = zstandard.ZstdDecompressor(
        zstandard.ZstdCompressionDict(files["dictionary.zdict"])
    )
    entries = TokenStore(spark, str(root)).index().orderBy("shard", "offset").collect()
    size_without_dictionary = 0
    for entry, (doc_id, _, ids) in zip(
        entries, build_expected_rows(recipe.load_word_bpe(), short_texts)
    ):
        shard = files[f"shards/{entry.shard:06d}.bin"]
        decompressed = decompressor.decompress(
            shard[entry.offset : entry.offset + entry.n_bytes]
        )
        assert entry.doc_id == doc_id
        assert (
            np.frombuffer(decompressed, manifest["id_type"]).astype("<u4").tobytes()
            == ids
        )
        size_without_dictionary += len(zstandard.compress(decompressed))
    assert sum(entry.n_bytes for entry in entries) < 0.9 * size_without_dictionary


def test_reads_subset_of_documents(spark, root, short_texts):
    store = TokenStore(spark, str(root))
    doc_ids = [3, 4, 9, 399]
    expected = [
        row
        for row in build_expected_rows(recipe.load_word_bpe(), short_texts)
        if row[0] in doc_ids
    ]
    assert_same_rows(
        store.read(store.index().filter(col("doc_id").isin(doc_ids))), expected
    )


def test_detects_corruption_and_refuses_to_overwrite_store(spark, root, tmp_path):
    store = TokenStore(spark, str(tmp_path))
    files = read_files(root)
    with pytest.raises(FileNotFoundError):
        store.read()
    write_files(tmp_path, files | {"dictionary.zdict": b"another"})
    with pytest.raises(ValueError, match="another dictionary"):
        store.read()
    shard_path = "shards/000000.bin"
    write_files(tmp_path, files | {shard_path: files[shard_path][:-6] + b"damage"})
    with pytest.raises(PythonException):
        store.read().collect()
    with pytest.raises(FileExistsError):
        store.write(make_docs_df(spark, []), recipe.load_word_bpe())


def test_handles_custom_tokenizer_32_bit_ids_duplicate_rows_null_ids_and_conflicting_columns(
    spark, tmp_path
):
    path = Path(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    encoder = TokenEncoder.from_file(path, end_id=70_000)
    store = TokenStore(spark, str(tmp_path))
    rows = [(None, "no  id\n"), (-5, None), (1, "again"), (1, "again"), (1, "other")]
    docs_df = make_docs_df(spark, rows[::-1]).withColumns(
        dict.fromkeys(["start", "shard"], lit("mine"))
    )
    store.write(docs_df, encoder)
    assert collect_rows(store.read().orderBy("start")) == list(
        build_expected_rows(encoder, rows)
    )


def test_handles_empty_input(spark, tmp_path):
    store = TokenStore(spark, str(tmp_path))
    store.write(make_docs_df(spark, []), recipe.load_word_bpe())
    assert store.read().isEmpty()


def test_full_cache_drops_pieces_without_changing_output():
    cache_misses = []

    def encode(pieces):
        cache_misses.extend(pieces)
        return [list(piece.encode()) for piece in pieces]

    cache = PieceCache(encode, capacity=4)
    for batch in ([["a", "bc", "a"], []], [["d", "e", "f", "a"]], [["f", "bc"], [""]]):
        ids = cache.encode(pa.array(batch, pa.list_(pa.string())))
        assert ids.to_pylist() == [list("".join(pieces).encode()) for pieces in batch]
    assert cache_misses == ["a", "bc", "d", "e", "f", "f", ""]


def test_lookup_does_not_allocate_hash_table_for_entire_cache():
    cache = PieceCache(
        lambda pieces: [[int(piece)] for piece in pieces], capacity=10**6
    )
    cache.encode(pa.array([list(map(str, range(200_000)))]))
    pool = pa.default_memory_pool()
    allocated_before = pool.total_bytes_allocated()
    assert cache.encode(pa.array([["7", "200000", "7"], []])).to_pylist() == [
        [7, 200_000, 7],
        [],
    ]
    assert pool.total_bytes_allocated() - allocated_before < 8 << 20
