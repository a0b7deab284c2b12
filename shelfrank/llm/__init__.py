"""LLM training data preparation: extraction, filtering, deduplication, mixing and tokenization.

Nothing else in the library depends on this package. Operators read the ``doc_id`` and ``text``
columns unless documented otherwise. An operator that adds columns overwrites input columns with
the same names and preserves all others. Empty input produces an empty result.
"""
