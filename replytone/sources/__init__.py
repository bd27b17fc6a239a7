"""Readers and writers: table folders, raw CSV lines, declared-schema CSV, archives."""
