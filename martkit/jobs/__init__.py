"""Batch jobs that update a warehouse in atomic steps."""
