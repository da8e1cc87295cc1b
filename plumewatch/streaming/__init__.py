"""Streaming jobs that maintain alerts and tables and recover their state after a restart."""
