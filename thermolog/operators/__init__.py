"""DataFrame -> DataFrame transforms and aggregates built from Spark expressions."""
