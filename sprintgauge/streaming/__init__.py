"""Tables maintained incrementally with Structured Streaming.

No job sets a watermark, because snapshots can arrive weeks late and must not be dropped. Results are independent
of batch boundaries and arrival order, and a job restarted with the same output resumes from its checkpoint.
"""
