"""Readers and writers for the retail datasets."""
