"""Data quality checks and deduplication audits."""
