"""Structured Streaming jobs over the viewing-event and booking-change feeds."""
