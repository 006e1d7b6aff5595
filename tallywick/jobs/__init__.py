"""End-to-end jobs that read from an input path and write their results to storage."""
