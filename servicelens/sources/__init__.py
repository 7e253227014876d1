"""Readers and writers for the support-desk tables."""
