"""Batch jobs that read from input paths, run the analytics in order and write the results."""
