"""Structured Streaming jobs that keep stored tables current as landed files arrive.

Each job checkpoints its progress, so a stopped job restarts where it left off without
losing or doubling rows.
"""
