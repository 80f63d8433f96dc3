"""Operators that transform DataFrames."""
