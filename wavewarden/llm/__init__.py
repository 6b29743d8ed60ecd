"""Corpus preparation for language-model training: cleaning, deduplication, tokenization, scoring.

Nothing else in the library depends on this subpackage.
"""
