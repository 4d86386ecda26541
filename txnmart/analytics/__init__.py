"""Estimates, record linkage and models on top of the raw layer and the mart."""
