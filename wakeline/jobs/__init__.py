"""Batch jobs: each reads from storage, writes its output and returns a report."""
