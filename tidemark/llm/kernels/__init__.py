"""Executor-side kernels that each process one bounded batch or group within a Spark task."""
