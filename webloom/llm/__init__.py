"""Preparing text for language-model training: counting, cleaning, deduplicating, packing and storing it.

Each module holds one operator with its own interface; :mod:`webloom.llm.queries`
applies them to a folder of Parquet tables.
"""
