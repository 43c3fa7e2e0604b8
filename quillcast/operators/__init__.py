"""Operators that transform DataFrames or fit models to them."""
