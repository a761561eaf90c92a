"""DataFrame operators: each takes and returns Spark DataFrames and works on batch and stream input."""
