"""I/O layer: schema definitions, CSV files, stored tables and job outputs.

Existing data is never overwritten or deleted. Writing to an existing path raises an error.
"""
