"""Predefined jobs that run on a folder of input tables.

Each job is a function of ``(spark, data_dir)`` that returns a DataFrame. Jobs that write tables
or files also take ``output_dir``, which defaults to a new subfolder of the shared folder.
"""
