"""Structured Streaming jobs that update versioned tables incrementally as input arrives."""
