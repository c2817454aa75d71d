"""Readers, writers, catalog tables and views."""
