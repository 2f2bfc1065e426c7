"""Streaming jobs for the live feed. Results depend only on arrival order, never on batch boundaries or restarts."""
