"""Operators for preparing text corpora to train language models.

Each module holds one operator with a general interface over DataFrames; ``queries``
applies them to a tables folder. Nothing else in the library imports this subpackage.
"""
