"""Preparing text and vectors for language-model training: mixing, deduplication, scoring, encoding and search."""
