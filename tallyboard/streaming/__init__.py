"""Structured Streaming jobs that incrementally update stored tables as raw rows arrive.

Each job takes a streaming DataFrame of raw rows and a warehouse, and returns the started query. Rows
may be duplicated or arrive months late, and none may be dropped, so no watermark is used. Results are
independent of micro-batch boundaries, arrival order and restarts.
"""
