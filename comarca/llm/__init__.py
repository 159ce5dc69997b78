"""Text corpus preprocessing for language model training.

The operators take a DataFrame of documents with an integer ``doc_id`` and a ``text`` column. Each
row is a separate document, even if its id is null or duplicated, and null text is treated as empty.
Nothing else in the library depends on this package.
"""
