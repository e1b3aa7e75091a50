"""Persisted tables maintained by incremental loads."""
