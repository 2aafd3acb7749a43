"""Readers for text files, directory trees, saved results, SequenceFiles and Parquet tables."""
