"""Operators for preparing large text corpora: mixing, search, deduplication, filtering and packing."""
