"""Utilities shared by all jobs: paths, scratch space, small DataFrames and session settings."""
