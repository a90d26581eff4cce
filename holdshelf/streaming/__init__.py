"""Structured Streaming jobs that update results incrementally as holds and orders arrive.

Holds can arrive months late and none may be dropped, so no job sets a watermark. Each ``track_``
function returns a writer that is ready to start with any trigger; each ``stream_`` function
replays a stored extract through one of them.
"""
