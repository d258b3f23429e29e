"""Batch jobs over a folder of landed raw tables."""
