"""Transformations between the data lake layers: Bronze to Silver to Gold."""
