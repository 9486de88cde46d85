"""Operators that turn a raw text corpus into training data.

Every operator is a plain ``DataFrame -> DataFrame`` function; the modules ending in
``_jobs`` apply them to a table folder. Nothing outside this package imports it.
"""
