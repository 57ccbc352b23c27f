"""Structured Streaming jobs over arriving tap records and export files.

Every job reads files as they land in a folder, keeps its progress and state
in a checkpoint folder, and writes to a sink that tolerates replays, so a
stopped job resumes where it left off without losing or repeating rows.
"""
