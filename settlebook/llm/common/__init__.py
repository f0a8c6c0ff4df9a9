"""Shared utilities for corpus operators: Arrow tasks, array helpers, file I/O and vocabularies."""
