"""Preparation of text corpora for training language models: cleaning, joining, mixing, sharding."""
