"""Structured Streaming jobs that keep stored tables consistent with their batch counterparts."""
