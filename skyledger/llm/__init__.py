"""Text-corpus operators: quality rules, deduplication, decontamination, mixing, sharding, scoring, extraction.

Every operator takes and returns DataFrames. Nothing else in the library imports
this package.
"""
