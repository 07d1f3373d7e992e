"""Preparing text corpora for language-model training: scoring, de-duplication, mixing, sharding, packing and search.

Every operator takes and returns DataFrames and works on whole tables and whole
texts.  ``jobs`` has one runnable job per operator over the tables of a folder.
"""
