"""Preparing text for language-model training: filtering, scoring, de-duplication and packing.

Each module holds one operator over DataFrames; ``jobs`` applies them to a
folder of tables.
"""
