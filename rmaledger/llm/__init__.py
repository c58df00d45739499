"""Preparing text collections for language-model training on Spark.

Each module holds one operator on DataFrames; `queries` applies the operators
to the tables of a folder.  Nothing else in the library imports this package.
"""
