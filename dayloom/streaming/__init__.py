"""Structured Streaming jobs that incrementally update stored tables.

Each `*_writer` function takes a streaming DataFrame and a directory, and returns a writer that only
needs a trigger. The directory contains both the stream's checkpoint and its output tables, which
must be retained or deleted together. A stream restarted on the same directory resumes from its
checkpoint with exactly-once semantics.
"""
