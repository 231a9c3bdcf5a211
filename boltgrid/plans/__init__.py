"""Batch jobs that modify stored tables. Each job commits atomically."""
