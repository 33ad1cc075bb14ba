"""Pipelines composed from the operators, and the batch jobs that refresh the stored tables."""
