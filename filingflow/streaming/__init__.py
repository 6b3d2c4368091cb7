"""Structured Streaming jobs that resume from their checkpoints without data loss or duplicates."""
