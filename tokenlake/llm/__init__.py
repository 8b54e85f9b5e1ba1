"""Preparing text for language-model training: filtering, de-duplication, mixing, output.

Each module holds one operator on DataFrames.  ``queries`` applies them to the
tables of a data folder.
"""
