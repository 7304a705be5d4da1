"""Spark ML models trained on postings and manual labels."""
