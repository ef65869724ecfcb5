"""Multi-step pipelines that modify stored tables: loading, building, validating and merging."""
