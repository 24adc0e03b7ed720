"""Structured Streaming jobs for incoming rating files and rating events."""
