"""Text corpus preprocessing for language model training.

The operators take and return DataFrames. ``queries`` applies each of them to the tables in a data folder. Nothing else
in the library depends on this package.
"""
