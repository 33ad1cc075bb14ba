"""Text preprocessing for language model training: scoring, filtering, deduplication and encoding.

Operators take a DataFrame of documents with an integer ``doc_id`` and a ``text`` column. Unless
documented otherwise, null text is treated as empty, text is never truncated, and empty input
produces empty output. Other columns are never read. Columns added by an operator overwrite
existing columns of the same name.
"""
