"""LLM training data preparation: filtering, deduplication, mixing and formatting.

Nothing else in the library depends on this package.
"""
