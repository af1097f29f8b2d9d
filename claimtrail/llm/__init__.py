"""Transformations that turn a text corpus into training data for language models.

Documents are DataFrames with an integer ``doc_id`` and a string ``text``. Words are delimited by ASCII
whitespace. Transformations that add columns overwrite existing columns of the same name and preserve the rest.
"""
