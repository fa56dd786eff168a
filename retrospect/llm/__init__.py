"""Corpus operators for training data: language id, deduplication, decontamination, mixing and more.

Nothing outside this subpackage imports it.
"""
