"""Structured Streaming jobs over the live feeds.

Each job reads a feed as a stream with its declared schema, records its
progress in a checkpoint folder so a restart resumes where it stopped, and
writes its output so that replaying a micro-batch changes nothing.
"""
