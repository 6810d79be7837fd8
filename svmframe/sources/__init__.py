"""Readers that turn stored text lines and tables into the sparse and dense forms, and writers back."""
