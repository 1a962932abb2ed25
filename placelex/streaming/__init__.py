"""Structured Streaming jobs.

Functions named with a verb take a streaming DataFrame and an output folder, process all available
input and return the stored result. Progress is checkpointed in that folder, so a scheduled rerun or
a restart after failure resumes without losing or duplicating rows. Functions named ``stream_*``
replay an entire input table through them in several micro-batches.
"""
