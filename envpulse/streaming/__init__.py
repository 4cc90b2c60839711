"""Structured Streaming jobs over the broker feed.

Decoding and windowing reuse the batch operators unchanged. Every query
keeps its offsets (and state) in its own checkpoint folder, so a stopped job
restarts where it left off.
"""
