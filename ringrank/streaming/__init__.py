"""Structured Streaming jobs that incrementally update stored tables as logs arrive.

Call records can arrive weeks late, lack a timestamp or be delivered twice. These jobs never drop a
row for those reasons: the final table is independent of batch size, arrival order and restarts.
"""
