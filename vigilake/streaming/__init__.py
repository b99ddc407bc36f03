"""Structured Streaming jobs that incrementally update tables.

Every job takes a stream, a table root and an optional run duration in seconds. It resumes from its
checkpoint under ``<root>/_checkpoints`` and writes each micro-batch exactly once. No job drops late
data, so results are independent of arrival order and batch boundaries.
"""
