"""Generic DataFrame operators with no banking-specific logic.

All operators are designed for skewed data, where a single hot key can account for a large fraction of the rows.
"""
