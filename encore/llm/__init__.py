"""Preparing text corpora for language-model training: each module is one operator over DataFrames.

Nothing else in the library imports this package.
"""
