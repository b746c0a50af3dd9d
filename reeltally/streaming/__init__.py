"""Structured Streaming jobs over the video-details landing area."""
