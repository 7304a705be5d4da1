"""End-to-end data lake jobs: landing, publishing, the daily refresh and backfills."""
