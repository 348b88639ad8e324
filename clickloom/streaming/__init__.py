"""Structured Streaming jobs.

Each job consists of a class that keeps its tables and checkpoints in one ``store`` directory, and a
function that runs it on a ``source``. By default, the function processes all available input and
returns the result; with ``Pace(follow=True)`` it runs until stopped. When restarted with
the same store, a job resumes without losing or duplicating input.
"""
