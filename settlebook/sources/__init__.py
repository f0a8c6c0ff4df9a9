"""Readers for inputs and delivered files, and writers for tables and ERP import files."""
