"""Column expressions composed from built-in Spark functions so that they run inside the JVM."""
