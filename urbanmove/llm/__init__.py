"""Operators that prepare text collections for training language models.

Each module holds one operator; ``queries`` applies them to a folder of
Parquet tables with production parameters.
"""
