"""Queries of the mart, each a function from tables to a DataFrame."""
