"""DataFrame transformations for each step of the accounting close."""
