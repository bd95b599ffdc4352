"""Analyses built on the operators and models, each returning one DataFrame."""
