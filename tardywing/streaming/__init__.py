"""Structured Streaming jobs whose results are unaffected by arrival order, late data, batch boundaries or restarts."""
