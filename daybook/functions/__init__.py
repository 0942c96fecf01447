"""Scalar expressions shared by all jobs. They run in the JVM and never raise on bad data.

They take and return Spark SQL strings for use with ``selectExpr``, ``where`` and ``expr``. A report has
hundreds of operators, and SQL strings need one JVM call per column instead of several per operator.
"""
