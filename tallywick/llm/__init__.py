"""Text corpus preparation for language model training: extraction, filtering, deduplication, mixing and encoding.

Document operators take a DataFrame with an integer ID column and a text column, by default ``doc_id``
and ``text``. Unless documented otherwise, null text is treated as empty, empty input produces empty
output, other columns pass through, and output columns overwrite existing columns of the same name.
"""
