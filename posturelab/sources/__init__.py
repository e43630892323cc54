"""Readers for the message archive, the stored tables and the live topic."""
