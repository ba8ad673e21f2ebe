"""Listening and account reports, built from DataFrames of cleaned plays and user history."""
