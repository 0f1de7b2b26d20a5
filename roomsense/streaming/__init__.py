"""Structured Streaming jobs over landed feed folders.

Feeds arrive as files in landing folders (offline stand-in for topics); each
job reads them with ``readStream`` and the same DataFrame operators as the
batch jobs, writing through checkpointed sinks.
"""
