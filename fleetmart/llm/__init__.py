"""Operators that prepare a text corpus for training a language model.

Nothing else in the library depends on this subpackage. Its operators take a DataFrame of
documents with an integer ``doc_id`` and a ``text`` column. Operators that add columns overwrite
existing columns of the same name and preserve all others.
"""
