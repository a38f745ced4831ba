"""Readers, writers and generators for graphs and ranks."""
