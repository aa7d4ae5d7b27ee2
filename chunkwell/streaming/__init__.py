"""Structured Streaming versions of the jobs.

Each ``start_`` function returns a running query whose result is unaffected by late data, duplicate
rows or micro-batch boundaries. Batch writes are idempotent, so a query restarted from the same
checkpoint directory resumes without losing or duplicating rows.
"""
