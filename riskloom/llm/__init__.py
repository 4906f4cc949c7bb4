"""Operators that prepare text for training language models.

Each module holds one operator over a DataFrame of documents.  Operators read
only the columns they are told to read and return the document id with their
own result columns, so extra columns in the input never clash with them.
``queries`` applies the operators to the tables of a folder.
"""
