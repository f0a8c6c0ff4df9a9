"""Lightweight models trained on statement and product catalogue data."""
