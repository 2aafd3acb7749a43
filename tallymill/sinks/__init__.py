"""Writers for sorted text formats, SequenceFiles, exports and Parquet tables."""
