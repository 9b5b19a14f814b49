"""Structured Streaming versions of the batch jobs.

Each job stores its checkpoints and tables under one folder and resumes from them on restart.
"""
