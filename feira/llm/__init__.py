"""Operators that prepare text corpora for training language models, and the queries that apply them."""
