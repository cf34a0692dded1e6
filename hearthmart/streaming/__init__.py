"""Structured Streaming versions of the reports and of price scoring.

Each ``append_*`` or ``update_*`` function takes streaming DataFrames, processes all available data
and stops. When rerun with the same folder, it resumes from its checkpoint without dropping or
duplicating rows. The jobs backfill these streams from stored tables.
"""
