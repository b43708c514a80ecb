"""Operators that prepare text corpora for training language models: filtering, de-duplication, mixing, sharding."""
