"""Scalar SQL expression builders.

Each function takes and returns Spark SQL expression strings, so the same definition works in
``selectExpr``, ``where`` and ``CREATE FUNCTION``, and is evaluated entirely in the JVM.
"""
