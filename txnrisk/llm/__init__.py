"""Operators for building text corpora at scale: deduplication, filtering, mixing and sharding."""
