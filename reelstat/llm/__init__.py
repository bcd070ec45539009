"""Operators for preparing text corpora: fingerprints, near-duplicates, classifiers, mixing, tokens."""
