"""Production settings shared by the corpus queries and the pipeline."""

from __future__ import annotations

import os
from pathlib import Path

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, lit, when

from wattbook.llm.byte_bpe import ByteBpe
from wattbook.llm.token_encoder import TokenEncoder

# Sources for each curated domain. All other sources are web crawls.
CURATED_SOURCES = {
    "books": ("src1", "src2", "src3"),
    "encyclopedia": ("src4", "src5"),
    "forums": ("src6", "src7", "src8", "src9"),
}
# Training mix weights. Sources within the same domain and language are weighted equally.
MIX_WEIGHTS = {
    "domain": {"web": 45, "books": 25, "encyclopedia": 15, "forums": 15},
    "lang": {"en": 5, "de": 2, "fr": 2, "es": 2},
    "source": {},
}


def source_domain(source: Column) -> Column:
    curated_cases = (
        when(source.isin(*sources), domain)
        for domain, sources in CURATED_SOURCES.items()
    )
    return coalesce(*curated_cases, lit("web"))


def _tokenizer_file(filename: str, directory: str | None) -> Path:
    return Path(directory or os.environ["TOKENIZER_DIR"], filename)


def load_multilingual_bpe(directory: str | None = None) -> ByteBpe:
    """Load the byte-level BPE vocabulary from ``directory``, defaulting to ``$TOKENIZER_DIR``."""
    return ByteBpe.from_file(_tokenizer_file("byte_bpe_multi_50k.tiktoken", directory))


def load_word_bpe(directory: str | None = None) -> TokenEncoder:
    """Load the word-level BPE vocabulary from ``directory``, defaulting to ``$TOKENIZER_DIR``."""
    path = _tokenizer_file("word_bpe_49k.json", directory)
    return TokenEncoder.from_file(path, end_id=1, word_by_word=True)
