"""Operators that prepare a text corpus for training a language model.

They take a DataFrame with an integer ``doc_id`` column and a ``text`` column. Unless documented
otherwise, null text is treated as an empty string, text is never truncated, other columns are
ignored regardless of their names, and empty input produces empty output.
"""
