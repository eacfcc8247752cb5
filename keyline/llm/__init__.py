"""Operators that prepare text for language-model training, one module each.

Nothing else in the library imports this subpackage. Operators take DataFrames
with any extra columns; :mod:`keyline.llm.jobs` runs them over a folder of tables.
"""
