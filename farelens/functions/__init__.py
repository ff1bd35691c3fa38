"""Column-level building blocks: calendar arithmetic, text cleaning and predicates.

Every function maps Columns to a Column with built-in Spark expressions, so
the work stays inside whole-stage code generation.
"""
