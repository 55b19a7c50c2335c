"""Batch jobs that write their results to storage. Each is safe to interrupt and rerun."""
