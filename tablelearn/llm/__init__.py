"""Operators for preparing language-model training data: text, vectors, pages and URLs.

Nothing else in the library depends on this subpackage.
"""
