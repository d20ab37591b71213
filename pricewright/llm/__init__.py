"""Operators that prepare a text corpus for training a language model.

Each operator takes DataFrames and the names of its input columns. All other columns pass through
unchanged, except that an output column overwrites an existing column of the same name.
"""
