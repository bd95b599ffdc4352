"""Batch jobs that take input DataFrames and publish tables under an output directory."""
