"""Generic operators that take DataFrames and column names and contain no loan-specific logic."""
