"""Structured Streaming jobs that keep result tables up to date.

Clinical records can arrive weeks after the event and must still be processed, so no job sets a watermark.
"""
