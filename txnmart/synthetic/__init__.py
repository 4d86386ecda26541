"""Synthetic bank data generation at any scale and fault injection for any dataset, for testing rules and loads."""
