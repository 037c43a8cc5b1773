"""Column expressions for money, dates, text and aggregates. All of them run inside the JVM."""
