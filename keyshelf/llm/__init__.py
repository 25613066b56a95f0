"""Preparation of text corpora: cleaning, deduplication, mixing, packing and sharding of documents."""
