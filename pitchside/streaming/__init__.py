"""Structured Streaming jobs over sign-up exports as they land."""
