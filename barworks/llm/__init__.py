"""Operators that turn raw text corpora into training data: rules, dedup, tokens, packing, shards."""
