"""Structured Streaming jobs that incrementally update tables as files arrive.

Each job checkpoints its progress and state in its output directory. Restarting with the same
directory resumes from the checkpoint without losing or duplicating rows.
"""
