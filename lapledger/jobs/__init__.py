"""Batch jobs. Each reads and validates its input, writes its output and returns a summary report."""
