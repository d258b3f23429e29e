"""Structured Streaming jobs over landed raw tables read as file streams."""
