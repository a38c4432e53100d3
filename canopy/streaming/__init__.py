"""Structured Streaming forms of the curation, CSV, scoring and monitoring jobs.

Each stream reads a table folder as a file-source stream, keeps its progress
in a checkpoint under the job's output folder, and is written so that a stop
and restart from that progress gives the same final tables as the batch job.
"""
