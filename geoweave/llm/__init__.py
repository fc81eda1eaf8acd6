"""Operators for preparing text corpora: deduplication, filters, fingerprints and token ids.

Nothing else in the library depends on this subpackage.
"""
