"""Column expressions, plus NumPy sliding window functions for cases where Spark window frames are slow."""
