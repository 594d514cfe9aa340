"""Generic DataFrame transformations for any table that has the specified columns.

They can be chained with `DataFrame.transform`. Column names that start with an underscore are
reserved for intermediate values.
"""
