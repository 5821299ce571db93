"""Small synthetic test corpora and pure-Python reference implementations."""

import random
import re
import string
from typing import NamedTuple

DOCUMENT_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "\n\n\n\n",
    "x",
    "12 34 !!",
    "One two THREE four",
    "one\ttwo three\r\nfour ",
    "END end <|endoftext|> it's they'll",
    "İstanbul ǅ ΣΊΣΥΦΟΣ é ́ a b c\x1cd\x00e\x85f",
    "風力 発電 😀 👩‍👩‍👧 \U000323b0\U0003d000a",
    "la " * 50,
    "a\nb\nc\n\na\r\n b\nc\nd\na\nb\nc",
    "#*$%&|<> " * 30,
    "z" * 3_000,
]


class Document(NamedTuple):
    doc_id: int
    text: str
    lang: str = "en"
    source: str = "src0"
    n_chars: int = 0


class TextGenerator:
    """Generate random text in a synthetic language with Zipf-distributed word frequencies."""

    def __init__(self, seed, alphabet=string.ascii_lowercase):
        self.random = random.Random(seed)
        lengths = (self.random.randint(2, 8) for _ in range(3_000))
        self.vocabulary = [
            "".join(self.random.choices(alphabet, k=length)) for length in lengths
        ]

    def words(self, count):
        weights = [1 / rank for rank in range(1, len(self.vocabulary) + 1)]
        return self.random.choices(self.vocabulary, weights, k=count)

    def text(self, word_count):
        words = self.words(word_count)
        lines = (
            " ".join(words[start : start + 12]) for start in range(0, word_count, 12)
        )
        return "\n".join(f"{line.capitalize()}." for line in lines)


def make_docs_df(spark, rows):
    """Create a documents DataFrame from ``(doc_id, text, ...)`` tuples."""
    return spark.createDataFrame(
        [Document(*row) for row in rows], DOCUMENT_SCHEMA
    ).coalesce(2)


def words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def split_lowercase_words(text):
    return words((text or "").encode().lower().decode())


def compute_shingles(text):
    tokens = split_lowercase_words(text)
    return {
        tuple(tokens[start : start + 5])
        for start in range(max(1, len(tokens) - 4))
        if tokens
    }


def brute_force_components(texts_by_id, threshold_pct):
    """Map each id to the smallest id in its connected component, using all-pairs Jaccard."""
    shingles_by_id = {
        doc_id: compute_shingles(text) for doc_id, text in texts_by_id.items()
    }
    component_ids = {}
    for root_id in sorted(shingles_by_id):
        stack = [] if root_id in component_ids else [root_id]
        component_ids.setdefault(root_id, root_id)
        while stack:
            shingles = shingles_by_id[stack.pop()]
            for other_id in shingles_by_id.keys() - component_ids.keys():
                overlap = len(shingles & shingles_by_id[other_id])
                if overlap and 100 * overlap >= threshold_pct * (
                    len(shingles) + len(shingles_by_id[other_id]) - overlap
                ):
                    component_ids[other_id] = root_id
                    stack.append(other_id)
    return component_ids


def assert_no_python_udfs_or_cross_joins(df):
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert not re.search("Python|Pandas|Arrow|Cartesian|NestedLoop", plan)
