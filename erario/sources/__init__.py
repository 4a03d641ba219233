"""Readers for the landing files, the report lines and the stored tables."""
