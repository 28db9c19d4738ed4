"""Operators that turn raw text into training data for language models.

Each module holds one operator with a general interface; ``jobs`` applies them
to a folder of tables.
"""
