"""Tables updated incrementally by Structured Streaming as files arrive.

No watermarks are used, so late data is never dropped. The final table is the same regardless of
arrival order, micro-batch size or restarts.
"""
