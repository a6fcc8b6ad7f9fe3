"""Column-level helpers shared by the operators; all built from Spark SQL functions."""
