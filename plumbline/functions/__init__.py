"""Column expressions used across the audit. All of them stay inside the JVM (no UDFs)."""
