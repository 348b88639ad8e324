"""Batch jobs, organized by domain.

A job is a function that takes a Spark session and a ``source`` (see ``clickloom.sources.tables``)
and returns a DataFrame. Jobs that persist output write it to a named subdirectory of
``destination``, or to a new directory in the shared workspace if no destination is given.
"""
