"""Batch jobs, each a function that takes ``(spark, data_dir, ...)`` and returns a DataFrame.

``data_dir`` contains the input tables. Jobs that write output also take ``out_dir``; see
:class:`slopewise.sources.outputs.OutputStore`. The ``sql`` directory contains DuckDB reference
queries for the deterministic jobs, and the tests compare the job results against them.
"""
