"""A PySpark data lake that turns job board feeds into deduplicated snapshots and market analytics."""

__version__ = "0.1.0"
