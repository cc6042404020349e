"""Operators that turn a raw document table into training data for language models.

Every operator takes a DataFrame of documents, reads only the columns it names, and treats a
NULL text as an empty one unless its docstring says otherwise.  Nothing else in the library
imports this package.
"""
