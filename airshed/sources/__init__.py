"""Data sources and sinks: landing zone feeds, stored tables, databases and scratch storage."""
