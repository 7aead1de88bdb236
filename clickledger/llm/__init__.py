"""Corpus preprocessing for LLM training: filtering, deduplication, pseudonymization, tokenization and packing.

Nothing else in the library imports this package. Its operators take and return DataFrames. Operators that add columns
overwrite input columns of the same name and pass all others through.
"""
