"""Structured Streaming jobs that keep spare-parts products current as changes arrive."""
