"""Batch jobs that combine operators with validation, quarantine, reporting and publishing.

Every job writes to a :class:`~linkrank.sources.versions.OutputFolder` and returns the version
it published. Rejected input goes to the ``quarantine`` subdirectory of the job's output.
"""
