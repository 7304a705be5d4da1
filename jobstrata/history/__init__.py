"""Posting history: lifecycles, versioning, change data capture and retention."""
