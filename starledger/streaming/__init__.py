"""Incremental loading of arriving delivery files."""
