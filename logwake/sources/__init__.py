"""Data sources and sinks: log files, input tables, stored tables and scratch storage."""
