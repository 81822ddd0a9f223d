"""Batch jobs that chain the operators and store their results."""
