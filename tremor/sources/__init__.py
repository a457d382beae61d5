"""Readers: stored tables, message topics, text feeds and archive files."""
