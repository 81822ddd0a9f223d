"""Text preparation for language model training: labelling, deduplication, mixing, tokenization and search.

Nothing else in the library depends on this package.
"""
