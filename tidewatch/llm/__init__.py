"""Operators that prepare a text corpus for language-model training.

Each module holds one operator with its own interface; :mod:`tidewatch.llm.jobs` applies
them to the tables of a folder.
"""
