"""Column expressions for money, dates, SKUs and names. All of them run inside the JVM."""
