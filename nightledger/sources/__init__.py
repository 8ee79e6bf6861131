"""Readers for the source database, the daily files and folders of stored tables."""
