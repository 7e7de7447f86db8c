"""Column expressions for text, vectors, sets, sampling and metrics. All run inside the JVM."""
