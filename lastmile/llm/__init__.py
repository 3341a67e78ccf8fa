"""Operators that turn a raw text corpus into training data.

Each module holds one operator with its own general interface; ``queries``
applies them to the tables of a table root and derives compact digests.
"""
