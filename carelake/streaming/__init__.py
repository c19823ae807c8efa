"""Structured Streaming jobs over the clinic tables read as streams."""
