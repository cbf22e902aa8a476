"""Operators that prepare a text corpus for training language models.

Each module holds one operator and its job over a folder of tables.  Nothing outside this
subpackage depends on it.
"""
