"""Operators that prepare text corpora for training: counts, duplicates, shards, quality, leaks, tokens.

Every operator takes a documents frame (an id column and a text column, any
further columns are ignored) and returns a frame of its own columns.
"""
