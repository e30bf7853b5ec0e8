"""Streaming jobs: continuous publishing, store requests and index sync."""
