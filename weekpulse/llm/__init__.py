"""Operators that prepare a text corpus for training language models.

Every operator takes DataFrames and returns a DataFrame. Each module also holds
a query of ``(spark, tables_folder)`` that applies its operator to a whole table.
"""
