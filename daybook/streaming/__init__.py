"""Streaming jobs that incrementally update stored tables.

No job uses a watermark, so late data is never dropped, and results are independent of
arrival order, micro-batch boundaries and restarts.
"""
