"""Operators that turn crawled text into training data for language models.

Nothing else in the library imports this package. Its modules are imported individually, so a job
needs only the third-party dependencies of the operators it uses.
"""
