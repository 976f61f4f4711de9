"""Batch jobs that update or audit stored tables. All are safe to rerun."""
