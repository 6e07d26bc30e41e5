"""Operators that compare two DataFrames and return the result as a DataFrame."""
