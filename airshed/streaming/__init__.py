"""Incremental jobs built on Structured Streaming.

Each job keeps a warehouse table up to date and stores its checkpoint in the warehouse. With an
``interval`` it runs until stopped. Without one it processes all available data and exits, so a
scheduler can run it again later.
"""
