"""Column expressions. All of them run in the JVM and none raises on bad data."""
