"""Typed scans, copy choice, fact loaders and sinks."""
