"""Corpus preparation for language-model training data: scoring, mixing, matching, search and tokens."""
