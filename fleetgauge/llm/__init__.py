"""Text preprocessing for language model training: filtering, deduplication, decontamination, packing and output.

The operators take and return DataFrames. Documents have a bigint ``doc_id`` and a string ``text``; other columns
are never read, regardless of their names. Nothing else in the library depends on this package.
"""
