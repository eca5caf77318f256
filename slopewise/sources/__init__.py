"""Readers for input tables, landing files and nested JSON, and storage for job output tables."""
