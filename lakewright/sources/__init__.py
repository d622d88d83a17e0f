"""Readers for files, databases and archived feeds."""
