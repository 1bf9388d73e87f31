"""Operators that prepare text corpora for language-model training.

Each module holds one operator: a DataFrame -> DataFrame function with its own
general interface, and a report of ``(spark, tables_dir)`` that applies it to a
whole table. Nothing else in the library imports this package.
"""
