"""Structured Streaming jobs: incremental ingest and continuously updated counts.

Sources are folders into which a collector drops new files; each file is
picked up once, and a checkpoint folder records which files and which state a
job has already processed, so a stopped job resumes where it left off.
"""
