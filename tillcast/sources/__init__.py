"""Schemas, readers, validation and database extraction for the nine raw tables."""
