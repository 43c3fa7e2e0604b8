"""Structured Streaming jobs. Each resumes from its checkpoint directory without losing or duplicating input."""
