"""Structured Streaming jobs. Each can be stopped at any time and resumes from its checkpoint."""
