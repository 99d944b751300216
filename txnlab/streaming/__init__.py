"""Streaming jobs that incrementally update tables as payment files arrive.

Each job takes streaming DataFrames and an ``out_dir``, which holds its tables and checkpoints.
A job restarted with the same directory resumes where it stopped, without losing or duplicating rows.
"""
