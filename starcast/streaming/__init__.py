"""Structured Streaming jobs for incoming rating files, rating events and scoring requests."""
