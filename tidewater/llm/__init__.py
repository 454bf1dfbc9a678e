"""Operators for preparing language-model training data: language identification,
near-duplicate joins, secret scans, quality rules, tokenisation, page extraction,
web archives, embedding deduplication and source mixing.

Nothing outside this package imports it.
"""
