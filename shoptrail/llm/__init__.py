"""Operators that turn a raw corpus into training data for language models.

Each operator has its own module, and :mod:`shoptrail.llm.queries` applies them to a folder of tables.
"""
