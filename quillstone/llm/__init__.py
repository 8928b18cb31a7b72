"""Operators for preparing text corpora: sharding, mixing, deduplication, search, tokens."""
