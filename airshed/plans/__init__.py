"""Batch jobs that read landed feeds or warehouse tables, write tables and report row counts."""
