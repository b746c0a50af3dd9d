"""Scans of the landing area and of the snapshot table."""
