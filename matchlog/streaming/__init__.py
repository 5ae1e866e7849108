"""Structured Streaming jobs that keep stored tables current as lines land.

Every job reads its source as a file stream, checkpoints its progress,
and publishes results through a committed table, so a restart resumes
without losing or double-counting a micro-batch.
"""
