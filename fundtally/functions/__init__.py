"""Column expressions. All are made of built-in functions, so they run inside the JVM."""
