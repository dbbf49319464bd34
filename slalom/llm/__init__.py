"""Operators that turn a document corpus into training data.

Every operator takes a DataFrame of documents (an id, a text, any further columns) and the names of
the columns it reads.  Python workers import this package, so it must be importable on the executors
(installed there or passed with ``--py-files``).
"""
