"""Operators that prepare text corpora for training language models.

Packing, licence recognition, near-duplicate removal, language-model scoring,
URL reputation, source mixing, quality models and rules, vector search and chat
formatting, each as a function on DataFrames. Nothing else in the library
depends on this subpackage.
"""
