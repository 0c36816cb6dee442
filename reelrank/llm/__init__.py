"""Operators that turn a raw text corpus into training data for language models.

Each module holds one operator that takes and returns DataFrames;
``queries`` applies them to whole tables.
"""
