"""Operators for preparing text and vectors as language-model training data.

Each module holds one operator with its own interface; ``jobs`` applies them to whole tables. Nothing
outside this subpackage imports it.
"""
