"""Column expressions for log lines, timestamps, URLs and hosts. All run inside the JVM."""
