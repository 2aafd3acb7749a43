"""Batch jobs that read input paths and write to an output path. Errors propagate to the caller."""
