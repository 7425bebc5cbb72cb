"""Operators for preparing language-model training data from a table of documents.

Every operator takes and returns Spark DataFrames. Those that read text work on Arrow batches with numpy, a bounded
slice of rows at a time; mixing and sharding use DataFrame functions only. ``jobs`` applies each to landed tables.
"""
