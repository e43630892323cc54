"""Structured Streaming jobs: the alert job and its quarantine, late-reading, window and session streams."""
