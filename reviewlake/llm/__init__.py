"""Operators that prepare documents for training language models.

Each module holds one operator over plain DataFrames; ``jobs`` applies them to the
document tables in a folder.
"""
