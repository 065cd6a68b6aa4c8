"""Structured Streaming jobs for the clean store table, the shared counts and the track catalog."""
