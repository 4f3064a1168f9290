"""Corpus preprocessing for language-model training: extraction, filtering, deduplication, tokenisation and packing."""
