"""Column expressions shared by the jobs; all are built-in Spark expressions
except the Unicode name normaliser, which is an Arrow-batched pandas UDF."""
