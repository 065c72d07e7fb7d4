"""Preparation of training text: language, duplicates, tokens, mixing, packing.

Nothing else in the library imports this package.
"""
