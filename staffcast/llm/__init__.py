"""Operators that clean, compare, mix and pack text and vectors for model training.

Each module holds one operator with its own general interface, and a job of the form
``(spark, tables) -> DataFrame`` that applies it to a folder of Parquet tables. Nothing
else in ``staffcast`` imports this subpackage.
"""
