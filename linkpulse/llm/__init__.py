"""Preparing text corpora for language-model training.

Each module holds one operation on a table of documents or web pages, written
as DataFrame jobs; ``jobs`` applies them to stored tables.
"""
