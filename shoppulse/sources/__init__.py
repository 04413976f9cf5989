"""Readers for landed topics, the change log and dimension tables."""
