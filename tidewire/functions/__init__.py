"""Column expressions that run entirely in the JVM and work on both batch and streaming DataFrames."""
