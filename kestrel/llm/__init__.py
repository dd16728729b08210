"""Operators that prepare text corpora for language-model training:
deduplication, filtering, privacy, formatting, tokenising and packing."""
