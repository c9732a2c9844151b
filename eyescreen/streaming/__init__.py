"""Structured Streaming jobs. Each resumes from its checkpoint with exactly-once results, however late data arrives."""
