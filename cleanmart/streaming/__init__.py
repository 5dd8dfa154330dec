"""Streaming loads that incrementally update stored tables.

No load uses a watermark, so late-arriving rows are never dropped. Results don't depend on arrival
order, micro-batch boundaries or restarts.
"""
