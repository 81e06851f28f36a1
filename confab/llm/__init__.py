"""Operators that prepare text for training language models.

Each module holds one operator and the job that applies it to the
``documents`` (or ``pages``) table of a folder.
"""
