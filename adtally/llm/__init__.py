"""Text preprocessing for LLM training: extraction, filtering, deduplication and tokenization.

Nothing else in the library imports this package.

Document operators take a DataFrame with an integer ``doc_id`` column and a ``text`` column. Unless
documented otherwise, they preserve all input rows (including duplicates), pass other columns through
unchanged, and add their results as columns. A result column overwrites an input column of the same
name. Empty input produces empty output.
"""
