"""Corpus preparation: quality, duplicates, leaks, mixing and sharding of text documents."""
