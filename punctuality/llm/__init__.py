"""Preparation of text corpora for training language models.

Each module holds one operator over a DataFrame of documents; ``jobs`` reads
the tables of a folder and applies the operators with production settings.
"""
