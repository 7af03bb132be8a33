"""Operators that prepare text corpora for language-model training.

Each module holds one operator as functions from DataFrames to DataFrames,
and a short job of ``(spark, root)`` that applies it to a table folder. The
rest of the library does not depend on this subpackage.
"""
