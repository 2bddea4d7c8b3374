"""Structured Streaming jobs on the live feed.

Each ``start`` takes a stream of ``log_feed`` rows and an output directory, and returns the running
query. Redelivered lines are deduplicated, and no job uses a watermark to drop late data. Results
are therefore independent of arrival order, batch size and restarts.
"""
