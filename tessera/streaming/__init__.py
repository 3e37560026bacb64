"""Streaming: pending sets and the sync kept current as the logs arrive."""
