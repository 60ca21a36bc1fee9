"""Operators for preparing text corpora: language, duplicates, contamination, mixing,
sharding, encoding, extraction, scoring and fixity."""
