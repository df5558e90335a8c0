"""Readers and writers of the chain's tables."""
