"""Incremental jobs: journal ingest, tank level and daily takings kept current as files land."""

__all__ = []
