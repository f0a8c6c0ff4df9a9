"""Structured Streaming jobs that keep tables up to date between accounting closes.

Each ``start_*`` function takes streaming DataFrames and an output folder, and returns the running
queries. When restarted on the same folder, the queries resume from their checkpoints. None uses a
watermark, because a statement that arrives months late must still be counted.
"""
