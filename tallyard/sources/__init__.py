"""Readers, writers and dataset schemas."""
