"""Batch jobs that compose operators and write their results. Each job is safe to rerun."""
