"""Operators that prepare a text corpus for training a language model.

Each operator takes DataFrames and returns a DataFrame. ``vitrina.llm.queries`` applies them to a
directory of tables.
"""
