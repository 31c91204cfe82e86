"""Structured Streaming jobs that keep a `Store` up to date as requests and tickets arrive.

Results are independent of micro-batch boundaries, and every job resumes after a restart without
losing or duplicating rows.
"""
