"""Writers for text reports and Parquet tables. Output is published atomically."""
