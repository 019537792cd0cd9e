"""Structured Streaming jobs over the raw sales and till-reading feeds."""
