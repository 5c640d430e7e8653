"""Streaming and incremental versions of the enrollment-spell jobs."""
