"""Batch jobs that orchestrate the operators and persist their output."""
