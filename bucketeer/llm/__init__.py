"""Operators for preparing text corpora: deduplication, filtering, extraction and tokenizing."""
