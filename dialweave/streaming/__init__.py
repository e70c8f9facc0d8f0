"""Structured Streaming jobs. Each query resumes from its checkpoint when restarted with the same output."""
