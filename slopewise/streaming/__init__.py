"""Streaming jobs that update tables as Parquet files arrive in an ``inbox`` directory.

Each processes the available files and returns its table, or keeps running if ``pace`` sets a trigger
interval. Restarted with the same ``out_dir``, it resumes without losing or duplicating input.
"""
