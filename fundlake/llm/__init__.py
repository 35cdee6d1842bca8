"""Preparation of language-model training text: one module per operator.

The operators take and return DataFrames; ``queries`` applies them to a folder
of tables. Nothing else in the library depends on this package.
"""
