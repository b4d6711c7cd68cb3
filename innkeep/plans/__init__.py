"""Whole jobs: read the sources, validate, report and store."""
