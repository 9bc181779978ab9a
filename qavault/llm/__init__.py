"""LLM training data preparation: filtering, deduplication, tokenisation and search.

Operators take DataFrames and resolve columns by name. Unless documented otherwise, null text is
treated as empty, empty input produces empty output, and extra input columns have no effect.
Operators that add columns overwrite any existing columns with the same names.
"""
