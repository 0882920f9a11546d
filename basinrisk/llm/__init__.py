"""Operators that prepare text for training language models.

Every operator takes and returns DataFrames, leaves its inputs alone and keeps
its memory bounded by one partition. ``queries`` applies each of them to a
folder of tables.
"""
