"""Audits and analyses of the close, implemented as DataFrame transformations."""
