"""Batch jobs that take input paths or tables and publish their results to a directory."""
