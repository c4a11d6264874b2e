"""Readers and writers: stored tables, CSV exports, JSON state and report files."""
