"""Preparing text for language-model training: filter, deduplicate, mix, score and tokenise."""
