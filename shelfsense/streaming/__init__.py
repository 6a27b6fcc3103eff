"""Streaming jobs that update tables incrementally as events arrive.

None of them sets a watermark: tracker events can arrive days late, and one bad future timestamp would
advance the watermark past every valid event. Each job produces the same rows as its batch counterpart,
regardless of micro-batch boundaries, arrival order and restarts.
"""
