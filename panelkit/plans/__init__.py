"""Analyses and cleaning jobs composed from panelkit's operators.

Each job has a transform over DataFrames and a ``(spark, base_dir)`` entry point that
reads the input tables under ``base_dir`` and returns the result DataFrame.
"""
