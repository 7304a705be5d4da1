"""Readers and writers. This is the only package that depends on the storage layout."""
