"""Structured Streaming jobs that incrementally update tables from crawl files and link changes.

Results are independent of batch boundaries and arrival order, and a job restarted with the same
directory resumes without losing or duplicating rows. Late data is always processed, so no job
sets a watermark.
"""
