"""Column expressions. Everything here uses Spark built-in functions and runs in the JVM."""
