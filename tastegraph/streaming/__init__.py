"""Structured Streaming versions of the job's aggregates, scorers and ingestion.

Every stream checkpoints its progress, so a restarted query resumes from the last committed
micro-batch without losing or repeating rows.
"""
