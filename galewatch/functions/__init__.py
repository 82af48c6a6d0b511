"""Column expressions for business rules and parsing, all evaluated in the JVM."""
