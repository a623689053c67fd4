"""Tables maintained incrementally with Structured Streaming.

Accounting rows can be backdated arbitrarily far, so no job here sets a watermark or drops late data.
Results do not depend on arrival order or batch boundaries, and every job resumes from its checkpoint
without losing or double-counting rows.
"""
