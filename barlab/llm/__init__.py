"""Preparing documents, web pages and conversations for language-model training.

Every module holds one operator on DataFrames. Operators that read whole texts do so in Arrow
batches with NumPy; everything that brings rows together is left to Spark.
"""
