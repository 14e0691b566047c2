"""Batch jobs that combine operators and write the results to a workspace."""
