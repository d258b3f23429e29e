"""Readers of landed tables and writers of job output."""
