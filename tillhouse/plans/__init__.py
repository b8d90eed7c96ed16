"""The batch jobs: staging, loading, refreshing, publishing and exporting."""
