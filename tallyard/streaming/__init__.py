"""Structured Streaming jobs that incrementally update stored results as files arrive.

Each job takes a ``Feed`` and an output directory, which also holds its checkpoint. Restarting with
the same directory resumes without losing or duplicating input. No job uses a watermark, because
payments and reports can arrive months late and must still be counted.
"""
