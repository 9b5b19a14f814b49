"""Text corpus preprocessing for language model training.

Operators take documents as DataFrames with an integer ``doc_id`` column and a string ``text``
column. Nothing else in the library imports this package.
"""
