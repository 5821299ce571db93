"""Test the suffix tree against a pure-Python reference model and on held-out texts."""

import math
import random
import zlib
from collections import Counter

import pytest
from pyspark.sql.functions import lit, repeat

from tests.helpers import assert_same_rows, collect_rows
from tests.llm.corpus import make_docs_df, split_lowercase_words
from tests.model import group_by_key
from wattbook.llm import suffix_tree
from wattbook.llm.queries import suffix_tree_scores
from wattbook.llm.suffix_tree import END, SuffixTreeModel, TreeSettings
from wattbook.storage import Folder


def tokens_of(text):
    return (*split_lowercase_words(text), END)


class ReferenceSuffixTree:
    def __init__(self, texts, settings=TreeSettings()):
        self.settings = settings
        self.counts = Counter(
            tokens[start : start + length]
            for tokens in map(tokens_of, texts)
            for length in range(1, settings.max_depth + 2)
            for start in range(len(tokens) - length + 1)
        )
        unigram_counts = [
            count for ngram, count in self.counts.items() if len(ngram) == 1
        ]
        self.denominator = sum(unigram_counts) + len(unigram_counts) + 1
        frequent = [
            ngram for ngram, count in self.counts.items() if count >= settings.min_count
        ]
        self.counts[()] = sum(unigram_counts)
        self.successors = group_by_key(
            (ngram[:-1], ngram[-1]) for ngram in frequent if len(ngram) > 1
        )
        diverging = filter(self.diverges, self.successors)
        self.states = {
            context[i:]: None for context in diverging for i in range(len(context))
        }
        for state in self.states:
            self.states[state] = 1 - sum(
                self.own(state, token) for token in self.successors[state]
            )

    def diverges(self, context):
        context_probs, backoff_probs = (
            [
                self.counts[(*history, token)] / self.counts[history]
                for token in self.successors[context]
            ]
            for history in (context, context[1:])
        )
        context_probs, backoff_probs = (
            [*probs, max(1 - sum(probs), 1e-12)]
            for probs in (context_probs, backoff_probs)
        )
        gain = self.counts[context] * sum(
            p * math.log(p / q) for p, q in zip(context_probs, backoff_probs)
        )
        return gain > self.settings.min_gain * len(self.successors[context])

    def own(self, state, token):
        count = self.counts[(*state, token)]
        is_frequent = count >= self.settings.min_count
        return is_frequent * (count - self.settings.discount) / self.counts[state]

    def probability(self, history, token):
        if not history:
            return (self.counts[(token,)] + 1) / self.denominator
        backoff_prob = self.probability(history[1:], token)
        if history not in self.states:
            return backoff_prob
        return self.own(history, token) + self.states[history] * backoff_prob

    def score(self, tokens, depth):
        return sum(
            math.log10(self.probability(tokens[max(0, i - depth) : i], token))
            for i, token in enumerate(tokens)
        )


def is_held_out(doc_id):
    return zlib.crc32(str(doc_id).encode()) % 7 == 2


@pytest.fixture(scope="module")
def scores(spark, corpus_dir):
    return suffix_tree_scores(spark, corpus_dir).collect()


def test_scores_match_reference_model(scores, documents):
    reference = ReferenceSuffixTree(
        row.text for row in documents if not is_held_out(row.doc_id)
    )
    expected = []
    for row in documents:
        tokens = tokens_of(row.text)
        token_counts = (
            len(tokens),
            sum((token,) in reference.counts for token in tokens),
            reference.counts[()],
        )
        expected_scores = (
            reference.score(tokens, 0),
            reference.score(tokens, reference.settings.max_depth),
        )
        expected.append(
            (row.doc_id, is_held_out(row.doc_id), *token_counts, *expected_scores)
        )
    assert {len(state) for state in reference.states} == {1, 2, 3}
    assert_same_rows(scores, expected)


def test_outperforms_unigram_baseline_on_held_out_texts(scores):
    gains = [row.score - row.base_score for row in scores if row.held_out]
    assert sum(gains) > 0 and sum(gain > 0 for gain in gains) > 0.7 * len(gains)


def test_uses_informative_long_contexts_and_probabilities_sum_to_one(spark):
    rng = random.Random(1)
    training_texts = [rng.choice(("a m x", "b m y")) for _ in range(200)]
    model = SuffixTreeModel.fit(make_docs_df(spark, enumerate(training_texts)))
    tokens = ["a", "b", "m", "x", "y", "unseen"]
    texts = [
        "",
        "a m",
        *(f"a m {token}" for token in tokens),
        *(f"b m {token}" for token in tokens),
    ]
    scored_df = model.score(make_docs_df(spark, enumerate(texts))).select(
        "doc_id", "score"
    )
    probs = {texts[doc_id]: 10**score for doc_id, score in collect_rows(scored_df)}
    assert (
        probs["a m x"] > 100 * probs["a m y"] and probs["b m y"] > 100 * probs["b m x"]
    )
    assert min(probs.values()) > 0 and sum(probs.values()) < 1

    reference = ReferenceSuffixTree(training_texts)
    for history in [(), ("m",), ("a", "m"), ("b", "m", "y")]:
        assert sum(
            reference.probability(history, token) for token in [*tokens, END]
        ) == pytest.approx(1)


def test_handles_empty_training_set_duplicate_rows_null_ids_and_conflicting_columns(
    spark,
):
    model = SuffixTreeModel.fit(make_docs_df(spark, []))
    docs_df = make_docs_df(spark, [(1, "a b"), (1, "a b"), (None, None)])
    scored_df = model.score(
        docs_df.withColumns(dict.fromkeys(["row", "token", "score"], lit("mine")))
    )
    assert_same_rows(
        scored_df, [(1, 3, 0, 0.0, 0.0), (1, 3, 0, 0.0, 0.0), (None, 1, 0, 0.0, 0.0)]
    )
    assert model.score(make_docs_df(spark, [])).isEmpty()


def test_retains_context_seen_five_times_in_millions_of_tokens(spark):
    rare_texts = ["a m x", "b m y"] * 5
    filler_df = spark.range(600).select(repeat(lit("z "), 10_000).alias("text"))
    model = SuffixTreeModel.fit(
        filler_df.union(make_docs_df(spark, enumerate(rare_texts)).select("text"))
    )

    reference = ReferenceSuffixTree(rare_texts)
    reference.counts.update({("z",): 6_000_000, (END,): 600})
    reference.denominator += 6_000_600 + 1
    texts = ["a m x", "a m y"]
    assert ("a", "m") in reference.states
    assert_same_rows(
        model.score(make_docs_df(spark, enumerate(texts))).select("doc_id", "score"),
        [
            (doc_id, reference.score(tokens_of(text), 3))
            for doc_id, text in enumerate(texts)
        ],
    )


@pytest.mark.parametrize("shared_bytes", [0, 20_000])
def test_tree_too_large_to_broadcast_falls_back_to_join_with_same_scores(
    spark, documents, monkeypatch, shared_bytes
):
    docs_df = make_docs_df(spark, documents)
    collected_tables = []
    original_to_arrow = type(docs_df).toArrow

    def spy_to_arrow(df):
        collected_tables.append(original_to_arrow(df))
        return collected_tables[-1]

    with monkeypatch.context() as patch:
        patch.setattr(type(docs_df), "toArrow", spy_to_arrow)
        model = SuffixTreeModel.fit(
            docs_df.filter("doc_id % 7 != 0"), shared_bytes=shared_bytes
        )
    assert max(table.nbytes for table in collected_tables) <= 2 * shared_bytes + 1_000
    assert len(model.common.sequences) < model.weights.filter("lift != 0").count() / 2

    reference = ReferenceSuffixTree(row.text for row in documents if row.doc_id % 7)
    doc_tokens = [(row.doc_id, tokens_of(row.text)) for row in documents]
    assert_same_rows(
        model.score(docs_df).select("doc_id", "base_score", "score"),
        [
            (doc_id, reference.score(tokens, 0), reference.score(tokens, 3))
            for doc_id, tokens in doc_tokens
        ],
    )


def test_bucketed_sequences_match_reference_and_only_weights_remain_on_disk(
    spark, documents, monkeypatch, tmp_path
):
    monkeypatch.setattr(suffix_tree, "_BUCKET_TOKENS", 3_000)
    monkeypatch.setattr(suffix_tree, "_BUCKET_TEXT_BYTES", 10_000)
    monkeypatch.setattr(
        "wattbook.scratch.shared_folder", lambda _: Folder(tmp_path.as_uri())
    )
    sample_docs = documents[:200]
    docs_df = make_docs_df(spark, sample_docs)
    model = SuffixTreeModel.fit(docs_df, shared_bytes=2_000)
    assert [path.name for path in tmp_path.glob("*/*")] == ["weights"]

    reference = ReferenceSuffixTree(row.text for row in sample_docs)
    assert_same_rows(
        model.score(docs_df).select("doc_id", "score"),
        [(row.doc_id, reference.score(tokens_of(row.text), 3)) for row in sample_docs],
    )
