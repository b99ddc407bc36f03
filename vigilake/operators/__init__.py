"""Generic relational operators on DataFrames, with no security-specific logic.

All operators preserve parallelism under key skew.
"""
