"""Operators that turn a table of documents into training data.

Each module holds one operator with a general interface: DataFrames in,
DataFrames out, column names and settings as arguments. `queries` applies them
to the tables of a data folder.
"""
