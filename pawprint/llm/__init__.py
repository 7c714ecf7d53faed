"""Operators that prepare text corpora for training language models, each on whole tables."""
