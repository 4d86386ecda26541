"""Data-quality rules, their results, and diagnostics of the raw feed."""
