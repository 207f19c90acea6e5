"""Shared storage, size limits and size-aware DataFrame utilities."""
