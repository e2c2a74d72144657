"""Lake files: discovering and reading CSV landing folders, writing and reading Parquet zones."""
