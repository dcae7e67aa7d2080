"""Text preprocessing for language-model training: filtering, deduplication, formatting and packing.

The operators take a DataFrame with ``doc_id`` and ``text``. ``corpus`` documents how they handle
edge cases, and ``queries`` applies each operator to a data folder. Nothing else in the library
imports this package.
"""
