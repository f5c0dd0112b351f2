"""Text corpus preparation for language model training: scoring, cleaning, deduplication, packing.

Operators select only the columns they need, so extra input columns never collide with their output.
Nothing else in the library depends on this package.
"""
