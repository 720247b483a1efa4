"""Structured Streaming jobs that incrementally update stored tables from the feeds.

Each job processes the files that have arrived since its last run with the same ``output`` and
returns the updated table. If ``every`` is set to a trigger interval, such as "1 minute", the job
keeps running instead. ``files_per_batch`` limits the size of a micro-batch.
"""
