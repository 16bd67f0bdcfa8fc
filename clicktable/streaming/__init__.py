"""Structured Streaming jobs. Each stores its offsets, state and outputs in one directory and resumes from it."""
