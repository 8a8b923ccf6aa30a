"""Scalar column functions, all built from Spark's JVM-side expressions."""
