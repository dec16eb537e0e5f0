"""Column-level functions: JSON parsing, UTC calendar buckets and number
formatting.  Each returns a Spark ``Column`` built from built-in functions."""
