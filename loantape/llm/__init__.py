"""Operators that prepare a corpus of documents for language-model training.

Every operator takes DataFrames and returns DataFrames; `queries` applies each of
them to the whole `documents` table.  Unless an operator says otherwise a NULL text
is an empty text, and columns it does not use pass through unchanged.
"""
