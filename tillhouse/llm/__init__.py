"""Operators that prepare a text corpus for training language models.

Each operator takes DataFrames and reads only its documented columns, so other columns can have
any name. IDs are integers. `queries` applies each operator to a directory of Parquet tables.
Nothing else in the library imports this package.
"""
