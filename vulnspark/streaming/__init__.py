"""Structured Streaming jobs.

Each job takes streaming DataFrames and returns a ``DataStreamWriter`` for ``runner.start``.
No job uses a watermark: late-arriving pages and rows are always processed, so results are
independent of arrival order, micro-batch boundaries and restarts.
"""
