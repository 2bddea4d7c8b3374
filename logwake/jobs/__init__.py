"""Batch jobs that write reports and update stored tables."""
