"""Data sources and storage: feeds, databases, tables and models."""
