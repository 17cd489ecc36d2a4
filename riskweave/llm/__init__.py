"""Operators that prepare text for training language models.

Each module holds one operator over a DataFrame of texts and a thin job
``(spark, folder)`` that applies it to the folder's tables.
"""
