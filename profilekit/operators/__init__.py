"""Operators that transform DataFrames or aggregate them into summaries of bounded size."""
