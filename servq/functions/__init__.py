"""Column-expression helpers: everything here builds JVM-side Spark expressions."""
