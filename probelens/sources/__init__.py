"""Readers at the edge of the engine: capture files, the message topic, the vendor registry."""
