"""Built-in queries: functions that take a session and a data directory and return a DataFrame.

The directory holds the raw feeds and is treated as read-only. Queries backed by a job that writes
tables run that job in a temporary warehouse in scratch space.
"""
