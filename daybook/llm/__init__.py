"""Operators that turn a text corpus into training data for language models.

Operators take a DataFrame of documents with an integer ``doc_id`` and a string ``text``. Other
columns may have any name. Operators that append columns overwrite input columns of the same name.
Nothing else in Daybook depends on this package.
"""
