"""Structured Streaming jobs that incrementally update workspace tables from incoming score deliveries.

The source restates weeks that are years old, so no job sets a watermark: late data must not be dropped. State is
kept per key or limited to a trailing window, and every job resumes from its checkpoint in the workspace.
"""
